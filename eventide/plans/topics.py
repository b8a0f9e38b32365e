"""Jobs over the record topics: inspection, post and line analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.jsonx import utf8
from eventide.functions.text import analyze, split_spaces
from eventide.operators import posts as P
from eventide.operators.relational import (arg_max, cogroup_lists, group_count,
                                           sample_fraction, sample_n, top_ranked)
from eventide.session import prepare, work_dir
from eventide.sinks.archive import archive_records, read_archive
from eventide.sources.kafka import read_topics
from eventide.sources.tables import read_table, table_path
from eventide.sources.topics import decode_records, offset_range, select_records
from eventide.streaming.runner import for_each_batch

RECORD_COLS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "topic_records")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the ``lines`` topic as text (null values kept)."""
    rec = _records(spark, data_dir).where(F.col("topic") == "lines")
    return rec.select("partition", "offset", "timestamp", utf8("key").alias("key_text"),
                      utf8("value").alias("line"))


# ---------------------------------------------------------------- inspection

def topic_record_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with key and value shown as UTF-8 text."""
    return decode_records(_records(spark, data_dir))


TOPIC_RECORD_DECODE_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key_text, decode(value) AS value_text, "timestamp"
FROM topic_records
"""


def topic_regex_select(spark: SparkSession, data_dir: str, assign=None, subscribe=None,
                       pattern: str | None = None) -> DataFrame:
    """Records chosen by exactly one of an assignment, a topic list or a whole-name pattern.

    Without any of them, posts and tweets are chosen; with more than one the job fails.
    """
    if assign is None and subscribe is None and pattern is None:
        pattern = "(posts|tweets)"
    return select_records(_records(spark, data_dir), assign=assign, subscribe=subscribe,
                          pattern=pattern).select(*RECORD_COLS)


TOPIC_REGEX_SELECT_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_records WHERE regexp_full_match(topic, '(posts|tweets)')
"""


def topic_offset_range_read(spark: SparkSession, data_dir: str, topic: str = "posts",
                            start: dict | None = None, end: dict | None = None) -> DataFrame:
    """A bounded replay: start <= offset < end per partition (-2 earliest, -1 latest)."""
    start = {0: 5, 1: -2} if start is None else start
    end = {0: 120, 1: -1} if end is None else end
    return offset_range(_records(spark, data_dir), topic, start, end)


TOPIC_OFFSET_RANGE_READ_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_records
WHERE topic = 'posts'
  AND (("partition" = 0 AND "offset" >= 5 AND "offset" < 120) OR "partition" <> 0)
"""


def topic_archive(spark: SparkSession, data_dir: str, bootstrap: str | None = None, assign=None, subscribe=None,
                  pattern: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Archive the records of all topics, or of those chosen, by topic and day, each record once.

    Records are streamed from the brokers in ``bootstrap``, else from the landed table, from the
    first one on. A later run on the same folder adds what is new; a run that reads old records
    again, also with a new checkpoint, adds nothing.
    """
    prepare(spark)
    out = out_dir or work_dir(spark, "topic-archive")
    if assign is None and subscribe is None and pattern is None:
        pattern = ".*"
    records = read_topics(spark, bootstrap, None if bootstrap else table_path(data_dir, "topic_records"), assign, subscribe,
                          pattern, start="earliest", stream=True)
    for_each_batch(records, lambda batch, _: archive_records(batch, f"{out}/records"), f"{out}/_checkpoint")
    return read_archive(spark, f"{out}/records").select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "day")


TOPIC_ARCHIVE_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp", timestampType, CAST("timestamp" AS DATE) AS day FROM topic_records
"""


# ---------------------------------------------------------------- posts

# Post records whose value is a JSON object, parsed, as a DuckDB common table expression.
POSTS_CTE = """
posts_raw AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS v
  FROM topic_records WHERE topic = 'posts' AND value IS NOT NULL
),
posts AS (
  SELECT "partition", "offset", "timestamp",
         json_extract_string(v, '$.id') AS id,
         json_extract_string(v, '$.created_at') AS created_at,
         json_extract_string(v, '$.content') AS content,
         json_extract_string(v, '$.account.acct') AS account
  FROM posts_raw WHERE json_valid(v) AND json_type(v) = 'OBJECT'
)"""

# ISO 8601 instant as the jobs read it (DuckDB form of the same rule).
ISO_INSTANT_DUCK = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}"
           "(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})') THEN try_cast({c} AS TIMESTAMPTZ) END")


def post_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post rows; a value that is not a JSON object keeps its row with null fields."""
    p = P.decode_posts(_records(spark, data_dir), objects_only=False)
    return p.select("partition", "offset", "id", "created_at", "created_ts", "content")


POST_TOPIC_DECODE_SQL = f"""
WITH raw AS (
  SELECT "partition", "offset", decode(value) AS v FROM topic_records
  WHERE topic = 'posts' AND value IS NOT NULL
), obj AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM raw
)
SELECT "partition", "offset", json_extract_string(o, '$.id') AS id,
       json_extract_string(o, '$.created_at') AS created_at,
       {ISO_INSTANT_DUCK.format(c="json_extract_string(o, '$.created_at')")} AS created_ts,
       json_extract_string(o, '$.content') AS content
FROM obj
"""


def post_top_accounts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with most post records (retries count), ties by account."""
    p = P.decode_posts(_records(spark, data_dir)).where(F.col("account").isNotNull())
    counts = group_count(p, "account", name="n_posts")
    return top_ranked(counts, k, [F.col("n_posts").desc(), F.col("account")]).select("rank", "account", "n_posts")


POST_TOP_ACCOUNTS_SQL = f"""
WITH {POSTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, account) AS INTEGER) AS rank, account, n_posts
FROM (SELECT account, count(*) AS n_posts FROM posts WHERE account IS NOT NULL GROUP BY account)
ORDER BY n_posts DESC, account LIMIT 10
"""


def account_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the sorted list of its post ids (retries kept)."""
    p = P.decode_posts(_records(spark, data_dir)).where(F.col("id").isNotNull() & F.col("account").isNotNull())
    return p.groupBy("account").agg(F.sort_array(F.collect_list("id")).alias("ids"))


ACCOUNT_POST_IDS_SQL = f"""
WITH {POSTS_CTE}
SELECT account, list_sort(list(id)) AS ids FROM posts
WHERE id IS NOT NULL AND account IS NOT NULL GROUP BY account
"""


def longest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose content length (code points) equals the maximum, ties included."""
    p = P.decode_posts(_records(spark, data_dir)).where(F.col("content").isNotNull())
    p = p.select("partition", "offset", "id", F.length("content").cast("int").alias("length"))
    return arg_max(p, "length").select("partition", "offset", "id", "length")


LONGEST_POSTS_SQL = f"""
WITH {POSTS_CTE}, l AS (SELECT "partition", "offset", id, CAST(length(content) AS INTEGER) AS length
                        FROM posts WHERE content IS NOT NULL)
SELECT * FROM l WHERE length = (SELECT max(length) FROM l)
"""


def post_length_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post records, those with content, and their total characters."""
    p = P.decode_posts(_records(spark, data_dir))
    return p.agg(F.count(F.lit(1)).alias("n_posts"), F.count("content").alias("n_with_content"),
                 F.coalesce(F.sum(F.length("content")).cast("bigint"), F.lit(0).cast("bigint")).alias("total_chars"))


POST_LENGTH_TOTAL_SQL = f"""
WITH {POSTS_CTE}
SELECT count(*) AS n_posts, count(content) AS n_with_content,
       CAST(coalesce(sum(length(content)), 0) AS BIGINT) AS total_chars FROM posts
"""


def account_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts publishing both posts (handle before '@') and tweets (screen name)."""
    rec = _records(spark, data_dir)
    posts = P.decode_posts(rec).select(P.account_handle(F.col("account")).alias("account")).where(F.col("account").isNotNull())
    tweets = P.decode_tweets(rec).select(F.col("screen_name").alias("account")).where(F.col("account").isNotNull())
    return posts.distinct().join(tweets.distinct(), "account", "left_semi")


ACCOUNT_OVERLAP_SQL = f"""
WITH {POSTS_CTE},
tw AS (
  SELECT json_extract_string(decode(value), '$.user.screen_name') AS account FROM topic_records
  WHERE topic = 'tweets' AND value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
)
SELECT DISTINCT split_part(account, '@', 1) AS account FROM posts WHERE account IS NOT NULL
INTERSECT
SELECT DISTINCT account FROM tw WHERE account IS NOT NULL
"""


def account_posts_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, its post ids and profile-record offsets side by side (co-group)."""
    rec = _records(spark, data_dir)
    posts = (P.decode_posts(rec).where(F.col("account").isNotNull())
             .select(P.account_handle(F.col("account")).alias("account"), "id"))
    profiles = (rec.where((F.col("topic") == "profiles") & F.col("key").isNotNull() & F.col("value").isNotNull())
                .select(utf8("key").alias("account"), "offset"))
    return cogroup_lists(posts, profiles, "account", "id", "offset", "post_ids", "profile_offsets")


ACCOUNT_POSTS_PROFILES_SQL = f"""
WITH {POSTS_CTE},
l AS (SELECT split_part(account, '@', 1) AS account, list_sort(list(id) FILTER (WHERE id IS NOT NULL)) AS post_ids
      FROM posts WHERE account IS NOT NULL GROUP BY 1),
r AS (SELECT decode(key) AS account, list_sort(list("offset")) AS profile_offsets FROM topic_records
      WHERE topic = 'profiles' AND key IS NOT NULL AND value IS NOT NULL GROUP BY 1)
SELECT coalesce(l.account, r.account) AS account,
       coalesce(l.post_ids, CAST([] AS VARCHAR[])) AS post_ids,
       coalesce(r.profile_offsets, CAST([] AS BIGINT[])) AS profile_offsets
FROM l FULL OUTER JOIN r ON l.account = r.account
"""


def post_keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning a tracked keyword or hashtag, with the keywords found."""
    rec = _records(spark, data_dir)
    kw = P.term_set(read_table(spark, data_dir, "word_lists"), "keywords")
    found = P.keyword_matches(P.decode_posts(rec), kw)
    return found.select("partition", "offset", "id", "matched")


POST_KEYWORD_FILTER_SQL = f"""
WITH {POSTS_CTE},
kw AS (SELECT DISTINCT lower(trim(term)) AS term FROM word_lists WHERE list_name = 'keywords'),
tok AS (SELECT "partition", "offset", id, unnest(regexp_extract_all(lower(content), '[\\p{{L}}\\p{{N}}]+')) AS term FROM posts)
SELECT "partition", "offset", any_value(id) AS id, list_sort(list(DISTINCT tok.term)) AS matched
FROM tok JOIN kw ON tok.term = kw.term GROUP BY "partition", "offset"
"""


def _lexicon_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = _records(spark, data_dir)
    lex = P.lexicon_table(read_table(spark, data_dir, "word_lists"))
    return P.lexicon_sentiment(P.decode_posts(rec), lex)


def post_lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's summed lexicon weight and its positive / negative / neutral label."""
    return _lexicon_scored(spark, data_dir).select("partition", "offset", "id", "score", "label")


LEXICON_CTE = """
lex AS (SELECT lower(trim(term)) AS term, max(weight) AS weight FROM word_lists
        WHERE list_name = 'lexicon' GROUP BY 1),
tok AS (SELECT "partition", "offset", unnest(regexp_extract_all(lower(content), '[\\p{L}\\p{N}]+')) AS term FROM posts),
sc AS (SELECT "partition", "offset", sum(lex.weight) AS s FROM tok JOIN lex ON tok.term = lex.term GROUP BY 1, 2),
scored AS (
  SELECT p.*, coalesce(sc.s, 0.0) AS score,
         CASE WHEN coalesce(sc.s, 0) > 0 THEN 'positive' WHEN coalesce(sc.s, 0) < 0 THEN 'negative' ELSE 'neutral' END AS label
  FROM posts p LEFT JOIN sc ON p."partition" = sc."partition" AND p."offset" = sc."offset"
)"""

POST_LEXICON_SENTIMENT_SQL = f"""
WITH {POSTS_CTE}, {LEXICON_CTE}
SELECT "partition", "offset", id, score, label FROM scored
"""


def sentiment_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC hour and sentiment label, zero-filled from the first to the last hour."""
    scored = _lexicon_scored(spark, data_dir).where(F.col("created_ts").isNotNull())
    hourly = scored.groupBy(F.date_trunc("hour", "created_ts").alias("hour"), "label").agg(
        F.count(F.lit(1)).alias("n_posts"))
    span = scored.agg(F.date_trunc("hour", F.min("created_ts")).alias("lo"),
                      F.date_trunc("hour", F.max("created_ts")).alias("hi"))
    grid = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")).select(
        "hour", F.explode(F.array(*[F.lit(x) for x in ("positive", "negative", "neutral")])).alias("label"))
    return (grid.join(hourly, ["hour", "label"], "left")
            .select("hour", "label", F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts")))


SENTIMENT_HOURLY_SQL = f"""
WITH {POSTS_CTE}, {LEXICON_CTE},
t AS (SELECT label, {ISO_INSTANT_DUCK.format(c="created_at")} AS ts FROM scored),
h AS (SELECT date_trunc('hour', ts) AS hour, label, count(*) AS n FROM t WHERE ts IS NOT NULL GROUP BY 1, 2),
g AS (SELECT unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS hour
      FROM t WHERE ts IS NOT NULL),
grid AS (SELECT hour, label FROM g, (VALUES ('positive'), ('negative'), ('neutral')) v(label))
SELECT grid.hour, grid.label, coalesce(h.n, 0) AS n_posts
FROM grid LEFT JOIN h ON grid.hour = h.hour AND grid.label = h.label
"""


def post_sample_n(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 7) -> DataFrame:
    """Exactly min(n, records) post records, the same rows for the same seed."""
    rec = _records(spark, data_dir).where(F.col("topic") == "posts")
    picked = sample_n(rec, n, seed, ["partition", "offset"])
    data = F.when(F.json_object_keys(utf8("value")).isNotNull(), F.get_json_object(utf8("value"), "$.id"))
    return picked.select("partition", "offset", data.alias("id"))


def post_sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Bernoulli sample of post records with the given expected fraction."""
    rec = _records(spark, data_dir).where(F.col("topic") == "posts")
    picked = sample_fraction(rec, fraction, seed, ["partition", "offset"])
    data = F.when(F.json_object_keys(utf8("value")).isNotNull(), F.get_json_object(utf8("value"), "$.id"))
    return picked.select("partition", "offset", data.alias("id"))


# ---------------------------------------------------------------- lines

LINES_CTE = """
lines AS (SELECT "partition", "offset", "timestamp", decode(key) AS key_text, decode(value) AS line
          FROM topic_records WHERE topic = 'lines')"""


def line_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words split at every single space, exactly as written, counted."""
    words = _lines(spark, data_dir).select(F.explode(split_spaces("line")).alias("word"))
    return group_count(words, "word")


LINE_WORD_COUNT_SQL = f"""
WITH {LINES_CTE}
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM lines WHERE line IS NOT NULL)
GROUP BY word
"""


def line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whole line (null values left out)."""
    return group_count(_lines(spark, data_dir).where(F.col("line").isNotNull()), "line")


LINE_FREQUENCY_SQL = f"""
WITH {LINES_CTE}
SELECT line, count(*) AS n FROM lines WHERE line IS NOT NULL GROUP BY line
"""


def line_contains_counts(spark: SparkSession, data_dir: str, needles=("a", "b")) -> DataFrame:
    """Lines containing each needle plus the total, all in one aggregate pass."""
    lines = _lines(spark, data_dir)
    aggs = [F.count_if(F.col("line").contains(x)).alias(f"n{i}") for i, x in enumerate(needles)]
    wide = lines.agg(F.count(F.lit(1)).alias("total"), *aggs)
    rows = [F.struct(F.lit(x).alias("needle"), F.col(f"n{i}").alias("n")) for i, x in enumerate(needles)]
    rows.append(F.struct(F.lit(None).cast("string").alias("needle"), F.col("total").alias("n")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


LINE_CONTAINS_COUNTS_SQL = f"""
WITH {LINES_CTE}
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(line, 'a')) AS n FROM lines
UNION ALL SELECT 'b', count(*) FILTER (WHERE contains(line, 'b')) FROM lines
UNION ALL SELECT NULL, count(*) FROM lines
"""


def line_top_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent analysed terms of the lines, stop words left out."""
    stops = P.term_set(read_table(spark, data_dir, "word_lists"), "stop_en", "stop_it")
    terms = _lines(spark, data_dir).select(F.explode(analyze("line")).alias("term"))
    kept = terms.join(stops, "term", "left_anti")
    counts = group_count(kept, "term")
    return top_ranked(counts, k, [F.col("n").desc(), F.col("term")]).select("rank", "term", "n")


LINE_TOP_TERMS_SQL = f"""
WITH {LINES_CTE},
st AS (SELECT DISTINCT lower(trim(term)) AS term FROM word_lists WHERE list_name IN ('stop_en', 'stop_it')),
t AS (SELECT unnest(regexp_extract_all(lower(line), '[\\p{{L}}\\p{{N}}]+')) AS term FROM lines),
c AS (SELECT term, count(*) AS n FROM t WHERE term NOT IN (SELECT term FROM st) GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
FROM c ORDER BY n DESC, term LIMIT 100
"""
