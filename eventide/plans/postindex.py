"""The post index: keyed writes from the posts topic, daily routing, search and entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import posts as P
from eventide.operators import search as S
from eventide.operators.entities import find_terms
from eventide.operators.feed import POST_ORDER, extract_feed, post_changes
from eventide.session import prepare, work_dir
from eventide.sinks.topics import publish_batch
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.changes import ChangeTable
from eventide.streaming.runner import for_each_batch

INDEX_COLUMNS = ["id", "created_at", "content", "partition", "offset"]


def _post_rows(records: DataFrame) -> DataFrame:
    p = P.decode_posts(records).where(F.col("id").isNotNull())
    return p.select("id", F.col("created_ts").alias("created_at"), "content", "partition", "offset", "timestamp")


def write_post_log(spark: SparkSession, data_dir: str, out: str) -> str:
    """Append the posts stream to a keyed log: each micro-batch in its own folder.

    A retried batch overwrites its own folder, so replays change nothing; the
    version kept per id is resolved when the index is read.
    """
    stream = _post_rows(stream_table(spark, data_dir, "topic_records").where(F.col("topic") == "posts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/log/batch={batch_id}")

    for_each_batch(stream, write, f"{out}/_checkpoint")
    return f"{out}/log"


def upsert_index(log: DataFrame) -> DataFrame:
    """Latest version per id: record time, then partition, then offset."""
    return P.latest_version(log.select(*INDEX_COLUMNS, "timestamp"), "id").select(*INDEX_COLUMNS)


def post_index_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts written by id from the topic stream; each id holds its latest version."""
    prepare(spark)
    out = out_dir or work_dir(spark, "post-index")
    log = write_post_log(spark, data_dir, out)
    return upsert_index(spark.read.parquet(log))


POSTS_INDEX_CTE = """
praw AS (SELECT "partition", "offset", "timestamp", decode(value) AS v FROM topic_records
         WHERE topic = 'posts' AND value IS NOT NULL),
pobj AS (SELECT *, json_extract_string(v, '$.id') AS id, json_extract_string(v, '$.content') AS content,
                json_extract_string(v, '$.created_at') AS created_text
         FROM praw WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
plog AS (SELECT id, CASE WHEN regexp_full_match(created_text, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
                     THEN try_cast(created_text AS TIMESTAMPTZ) END AS created_at,
                content, "partition", "offset", "timestamp" FROM pobj WHERE id IS NOT NULL),
idx AS (SELECT id, created_at, content, "partition", "offset" FROM (
          SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
          FROM plog) WHERE rn = 1)"""

POST_INDEX_UPSERT_SQL = f"WITH {POSTS_INDEX_CTE}\nSELECT * FROM idx"


def post_index_insert_only(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each id created once (its earliest record); later records with a known id go to a reject table."""
    prepare(spark)
    out = out_dir or work_dir(spark, "post-create")
    log = spark.read.parquet(write_post_log(spark, data_dir, out)).select(*INDEX_COLUMNS, "timestamp")
    kept = P.first_version(log, "id").select(*INDEX_COLUMNS)
    rejected = log.join(kept.select("id", "partition", "offset"), ["id", "partition", "offset"], "left_anti")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return kept


POST_INDEX_INSERT_ONLY_SQL = f"""WITH {POSTS_INDEX_CTE}
SELECT id, created_at, content, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS rn FROM plog) WHERE rn = 1"""


def post_daily_index(spark: SparkSession, data_dir: str, ttl_days: int = 7, as_of: str = "2024-04-01T00:00:00Z",
                     out_dir: str | None = None) -> DataFrame:
    """Posts routed to one index per UTC creation day; undated or expired posts are dropped and counted."""
    prepare(spark)
    out = out_dir or work_dir(spark, "daily-index")
    posts = P.decode_posts(read_table(spark, data_dir, "topic_records"))
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {ttl_days} DAYS")
    keep = F.col("created_ts").isNotNull() & (F.col("created_ts") >= cutoff)
    marked = posts.withColumn("__keep", keep)
    routed = marked.where("__keep").select(
        F.concat(F.lit("posts-"), F.date_format("created_ts", "yyyy-MM-dd")).alias("index_name"), "id",
        F.col("created_ts").alias("created_at"), "content", "partition", "offset")
    routed.write.partitionBy("index_name").parquet(f"{out}/indexes")
    marked.where(~F.col("__keep")).agg(F.count(F.lit(1)).alias("n_dropped")).write.json(f"{out}/dropped")
    back = spark.read.schema("id string, created_at timestamp, content string, partition int, offset bigint, "
                             "index_name string").parquet(f"{out}/indexes")
    return back.select("index_name", "id", "created_at", "content", "partition", "offset")


POST_DAILY_INDEX_SQL = f"""WITH {POSTS_INDEX_CTE},
d AS (SELECT id, CASE WHEN regexp_full_match(created_text, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})')
                    THEN try_cast(created_text AS TIMESTAMPTZ) END AS created_at, content, "partition", "offset" FROM pobj)
SELECT 'posts-' || strftime(created_at, '%Y-%m-%d') AS index_name, id, created_at, content, "partition", "offset"
FROM d WHERE created_at IS NOT NULL AND created_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 7 DAY"""
POST_DAILY_INDEX_SQL = POST_DAILY_INDEX_SQL.replace("{{", "{").replace("}}", "}")


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return upsert_index(_post_rows(read_table(spark, data_dir, "topic_records")))


DEFAULT_QUERY = "sasföbreck prarcabraind dream"


def post_search_rank(spark: SparkSession, data_dir: str, text: str = DEFAULT_QUERY, size: int = 10) -> DataFrame:
    """The ten indexed posts most relevant to a text query (BM25)."""
    return S.bm25_rank(_index(spark, data_dir), "id", "content", text, size)


POST_SEARCH_RANK_SQL = f"""WITH {POSTS_INDEX_CTE},
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('{DEFAULT_QUERY}'), '[\\p{{L}}\\p{{N}}]+')) AS term),
tok AS (SELECT id, coalesce(regexp_extract_all(lower(content), '[\\p{{L}}\\p{{N}}]+'), []) AS t FROM idx),
st AS (SELECT count(*) AS n, avg(len(t)) AS avg_len FROM tok),
dfs AS (SELECT term, (SELECT count(*) FROM tok WHERE list_contains(t, term)) AS df FROM q),
s AS (
  SELECT id, round(sum(CASE WHEN tf > 0 THEN ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
                                         / (tf + 1.2 * (0.25 + 0.75 * len(t) / avg_len)) ELSE 0 END), 6) AS score,
         max(tf) AS best
  FROM (SELECT tok.id, tok.t, dfs.df, len(list_filter(tok.t, lambda x: x = dfs.term)) AS tf FROM tok, dfs), st
  GROUP BY id
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank, id, score FROM s
WHERE best > 0 ORDER BY score DESC, id LIMIT 10"""
POST_SEARCH_RANK_SQL = POST_SEARCH_RANK_SQL.replace("{{", "{").replace("}}", "}")


def post_fuzzy_search(spark: SparkSession, data_dir: str, term: str = "prarcabrand", edits: int = 2) -> DataFrame:
    """Indexed posts holding a word within ``edits`` edits of the term, with the words matched."""
    return S.fuzzy_matches(_index(spark, data_dir), "id", "content", term, edits)


def post_text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed posts holding each analysed term at least once."""
    return S.term_doc_counts(_index(spark, data_dir), "content")


POST_TEXT_TERMS_SQL = f"""WITH {POSTS_INDEX_CTE}
SELECT term, count(*) AS n_docs FROM (
  SELECT DISTINCT id, unnest(regexp_extract_all(lower(content), '[\\p{{L}}\\p{{N}}]+')) AS term FROM idx)
GROUP BY term""".replace("{{", "{").replace("}}", "}")


def named_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer names in post content: longest match at each position, no overlaps."""
    prepare(spark)
    gazetteer = read_table(spark, data_dir, "word_lists").where(F.col("list_name") == "gazetteer").select("term", "label")
    posts = P.decode_posts(read_table(spark, data_dir, "topic_records")).where(F.col("content").isNotNull())
    return find_terms(posts, ["partition", "offset"], "content", gazetteer)


def feed_capture_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """JSON post objects carried by captured event-stream lines, published as ``posts`` records.

    Rejected data lines (not a JSON object) are counted beside the topic.
    """
    prepare(spark)
    out = out_dir or work_dir(spark, "feed")
    rows = extract_feed(read_table(spark, data_dir, "feed_lines")).persist()
    kept = rows.where("kept").drop("kept")
    publish_batch(kept.select(F.lit(None).cast("binary").alias("key"), F.col("payload").cast("binary").alias("value"),
                              F.lit("posts").alias("topic")), f"{out}/topic")
    rows.agg(F.count_if("kept").alias("n_kept"), F.count_if(~F.col("kept")).alias("n_rejected")) \
        .write.mode("overwrite").json(f"{out}/counts")
    rows.unpersist()
    return kept.select("capture_id", "line_no", "event_type", "payload")


FEED_CAPTURE_EXTRACT_SQL = """
WITH t AS (SELECT capture_id, line_no, trim(line) AS t FROM feed_lines),
c AS (SELECT capture_id, line_no, t,
             CASE WHEN starts_with(t, 'event:') THEN trim(substring(t, 7)) END AS set_type,
             CASE WHEN starts_with(t, 'data:') THEN trim(substring(t, 6)) END AS payload
      FROM t WHERE t <> '' AND NOT starts_with(t, ':')),
typed AS (SELECT *, last_value(set_type IGNORE NULLS) OVER (PARTITION BY capture_id ORDER BY line_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS event_type FROM c)
SELECT capture_id, line_no, event_type, payload FROM typed
WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'"""


def feed_live_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The captured feed's posts as they stand: latest version of each, without those that were deleted.

    Each run on a folder loads whole captures into its table. The table keeps a mark for
    every deleted post, so neither a capture that is loaded later nor one that is loaded again brings it back.
    """
    prepare(spark)
    table = ChangeTable(f"{out_dir or work_dir(spark, 'live-posts')}/posts", ["id"], POST_ORDER)
    table.write(post_changes(read_table(spark, data_dir, "feed_lines")), table.batches(spark))
    return table.read(spark).where(~F.col("deleted")).select("id", "account", "created_at", "content", "captured_at")


FEED_LIVE_POSTS_SQL = """
WITH t AS (SELECT capture_id, line_no, captured_at, trim(line, E' \t\n\x0B\f\r') AS t FROM feed_lines),
c AS (SELECT capture_id, line_no, captured_at,
             CASE WHEN starts_with(t, 'event:') THEN trim(substring(t, 7)) END AS set_type,
             CASE WHEN starts_with(t, 'data:') THEN trim(substring(t, 6)) END AS payload
      FROM t WHERE t <> '' AND NOT starts_with(t, ':')),
typed AS (SELECT *, last_value(set_type IGNORE NULLS) OVER (PARTITION BY capture_id ORDER BY line_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS event_type FROM c),
gone AS (SELECT payload AS id FROM typed WHERE event_type = 'delete' AND regexp_full_match(payload, '-?[0-9.eE+-]+')),
v AS (SELECT json_extract_string(payload, '$.id') AS id, json_extract_string(payload, '$.account.acct') AS account,
             json_extract_string(payload, '$.created_at') AS created_text, json_extract_string(payload, '$.content') AS content,
             captured_at, row_number() OVER (PARTITION BY json_extract_string(payload, '$.id')
                                             ORDER BY captured_at DESC, capture_id DESC, line_no DESC) AS rn
      FROM typed WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT' AND event_type IS DISTINCT FROM 'delete'
                   AND json_extract_string(payload, '$.id') IS NOT NULL)
SELECT id, account,
       CASE WHEN regexp_full_match(created_text, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
            THEN try_cast(created_text AS TIMESTAMPTZ) END AS created_at, content, captured_at
FROM v WHERE rn = 1 AND id NOT IN (SELECT id FROM gone)"""
