"""Accounts and topics in relation: who is mentioned, which hashtags meet, who posts where."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.functions.jsonx import utf8
from eventide.functions.text import clean_terms
from eventide.operators import posts as P
from eventide.plans.postindex import POSTS_INDEX_CTE
from eventide.plans.topics import ISO_INSTANT_DUCK, POSTS_CTE
from eventide.session import land, prepare
from eventide.sources.tables import read_table

MENTION = r"(?<![\p{L}\p{N}_])@([\p{L}\p{N}_]+)"
#: Share of influence that is passed on along links.
DAMPING = 0.85
#: Passing on ends when what is left to pass on is this small a share of the whole.
REST = 1e-13


def mention_links(posts: DataFrame) -> DataFrame:
    """``source, target``: the authors of posts and the accounts they mention, each pair once, in lower case."""
    author = F.lower(P.account_handle(F.col("account")))
    pairs = posts.select(author.alias("source"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("content"), F.lit(MENTION), 1))).alias("target"))
    return pairs.where("source != '' AND target != '' AND source != target").distinct()


def influence(links: DataFrame) -> DataFrame:
    """``account, n_mentioned_by, influence`` for all ends of ``links`` (``source, target``, each pair once).

    An account has influence of its own and gives 85 % of what it has to the accounts it
    links to, in equal parts; accounts without links give theirs to all. Influence adds up to 1.

    Everyone starts with 1 and passes on, step by step, only what came in with the last
    step, until next to nothing is left. The sum of all steps is in proportion to the
    influence. Steps are written, so a lost executor costs one step at most.
    """
    out = links.groupBy("source").agg((F.lit(DAMPING) / F.count(F.lit(1))).alias("share"))
    links = land(links.join(out, "source"), "links")
    accounts = land(links.select(F.col("source").alias("account")).union(links.select("target")).groupBy("account").agg(
        F.lit(1.0).alias("held")), "accounts")
    total = left = accounts.count()
    steps = [accounts]
    while left > REST * total:
        came = links.join(steps[-1], links["source"] == F.col("account")).groupBy(F.col("target").alias("account")).agg(
            F.sum(F.col("share") * F.col("held")).alias("held"))
        steps.append(land(came, "influence"))
        left = steps[-1].agg(F.sum("held")).first()[0] or 0.0
        total += left
    held = steps[0]
    for step in steps[1:]:
        held = held.union(step)
    mentioned = links.groupBy(F.col("target").alias("account")).agg(F.count(F.lit(1)).alias("n"))
    return held.groupBy("account").agg(F.sum("held").alias("held")).join(mentioned, "account", "left").select(
        "account", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_mentioned_by"), (F.col("held") / F.lit(total)).alias("influence"))


def account_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of each account in the network of who mentions whom in posts."""
    prepare(spark)
    return influence(mention_links(P.decode_posts(read_table(spark, data_dir, "topic_records"))))


def _tags(value: Column) -> Column:
    """The distinct hashtags of a post object: text elements of its ``tags``, trimmed and in lower case."""
    tags = F.variant_get(F.try_parse_json(value), "$.tags", "variant")
    each = F.try_variant_get(tags, "$", "array<variant>")
    texts = F.filter(each, lambda t: F.schema_of_variant(t) == "STRING")
    return F.array_distinct(F.filter(F.transform(texts, lambda t: clean_terms(F.variant_get(t, "$", "string"))), lambda t: t != ""))


def post_hashtag_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of hashtags used in the same posts, with the share of their posts that have both."""
    prepare(spark)
    records = read_table(spark, data_dir, "topic_records")
    posts = P.decode_posts(records, extra={"tags": _tags}).where(F.col("id").isNotNull())
    kept = P.latest_version(posts.select("id", "tags", "timestamp", "partition", "offset"), "id")
    tags = land(kept.select(F.array_sort("tags").alias("tags")).where(F.size("tags") > 0), "hashtags")
    used = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    later = tags.select("tags", F.posexplode("tags").alias("at", "tag_a")).select(
        "tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
    pairs = later.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_posts"))
    counted = pairs.join(used.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a").join(
        used.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b")
    return counted.select("tag_a", "tag_b", "n_posts", (F.col("n_posts") / (F.col("n_a") + F.col("n_b") - F.col("n_posts"))).alias("strength"))


POST_HASHTAG_GRAPH_SQL = f"""WITH {POSTS_INDEX_CTE},
last AS (SELECT v FROM pobj JOIN idx USING ("partition", "offset")),
t AS (SELECT row_number() OVER () AS doc, json_extract(v, '$.tags') AS tags FROM last WHERE json_type(v, '$.tags') = 'ARRAY'),
e AS (SELECT doc, unnest(CAST(tags AS JSON[])) AS e FROM t),
d AS (SELECT DISTINCT doc, lower(trim(json_extract_string(e, '$'))) AS tag FROM e WHERE json_type(e) = 'VARCHAR'),
g AS (SELECT * FROM d WHERE tag <> ''),
n AS (SELECT tag, count(*) AS n FROM g GROUP BY 1),
p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts FROM g a JOIN g b ON a.doc = b.doc AND a.tag < b.tag GROUP BY 1, 2)
SELECT tag_a, tag_b, n_posts, n_posts / (x.n + y.n - n_posts) AS strength FROM p JOIN n x ON tag_a = x.tag JOIN n y ON tag_b = y.tag"""


def tweet_post_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and tweets per account and UTC day; records without a readable time share a null day."""
    prepare(spark)
    records = read_table(spark, data_dir, "topic_records")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    posts = P.decode_posts(records).select(P.account_handle(F.col("account")).alias("account"), F.to_date("created_ts").alias("day"),
                                           one.alias("n_posts"), none.alias("n_tweets"))
    tweets = P.decode_tweets(records).select(F.col("screen_name").alias("account"), F.to_date("created_at").alias("day"), none, one)
    return posts.union(tweets).where(F.col("account").isNotNull()).groupBy("account", "day").agg(
        F.sum("n_posts").alias("n_posts"), F.sum("n_tweets").alias("n_tweets"))


TWEET_POST_ACCOUNT_ACTIVITY_SQL = f"""WITH {POSTS_CTE},
tw AS (SELECT decode(value) AS v FROM topic_records WHERE topic = 'tweets' AND value IS NOT NULL),
a AS (SELECT split_part(account, '@', 1) AS account, CAST({ISO_INSTANT_DUCK.format(c="created_at")} AS DATE) AS day, 1 AS p, 0 AS t FROM posts
      UNION ALL
      SELECT json_extract_string(v, '$.user.screen_name'),
             CAST(coalesce(try_strptime(json_extract_string(v, '$.created_at'), '%a %b %d %H:%M:%S %z %Y'),
                           make_timestamptz(TRY_CAST(json_extract_string(v, '$.timestamp_ms') AS BIGINT) * 1000)) AS DATE), 0, 1
      FROM tw WHERE json_valid(v) AND json_type(v) = 'OBJECT')
SELECT account, day, CAST(sum(p) AS BIGINT) AS n_posts, CAST(sum(t) AS BIGINT) AS n_tweets FROM a WHERE account IS NOT NULL GROUP BY 1, 2"""
