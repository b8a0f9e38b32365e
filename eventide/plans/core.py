"""Core row and set operations as jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.jsonx import utf8
from eventide.functions.numbers import last_digit
from eventide.functions.text import split_spaces
from eventide.operators import basic as B
from eventide.operators import accesslog as A
from eventide.operators.changelog import latest_per_key, profile_table
from eventide.operators.posts import account_handle, decode_posts, decode_tweets
from eventide.operators.relational import group_count, top_ranked
from eventide.session import prepare, work_dir
from eventide.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def project_expr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container samples with memory in MiB and total network bytes."""
    m = _t(spark, data_dir, "container_metrics")
    return B.project(m, "container_name", "sampled_at", (F.col("mem_bytes") / 1048576).alias("mem_mib"),
                     (F.col("net_in_bytes") + F.col("net_out_bytes")).alias("net_bytes"))


PROJECT_EXPR_SQL = """
SELECT container_name, sampled_at, mem_bytes / 1048576 AS mem_mib, net_in_bytes + net_out_bytes AS net_bytes
FROM container_metrics"""


def rename_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions renamed apart for a self-describing join side, with the counter's last digit."""
    imps = _t(spark, data_dir, "ad_events").where(F.col("event_kind") == "impression")
    out = B.rename_derive(imps, {"event_ts": "impsTimestamp", "user_id": "impsUserId", "ad_id": "impsAdId"},
                          {"value_digit": last_digit(F.col("value"))})
    return out.select("impsTimestamp", "value", "impsUserId", "impsAdId", "value_digit")


RENAME_DERIVE_SQL = """
SELECT event_ts AS impsTimestamp, value, user_id AS impsUserId, ad_id AS impsAdId, right(CAST(value AS VARCHAR), 1) AS value_digit
FROM ad_events WHERE event_kind = 'impression'"""


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions on ads other than 0 whose counter is a multiple of 7 (chained tests)."""
    ev = _t(spark, data_dir, "ad_events")
    return B.filter_all(ev, F.col("event_kind") == "impression", F.col("ad_id") != 0, F.col("value") % 7 == 0)


FILTER_ROWS_SQL = "SELECT * FROM ad_events WHERE event_kind = 'impression' AND ad_id <> 0 AND value % 7 = 0"


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shipper host and log source pairs."""
    return _t(spark, data_dir, "access_lines").select("shipper_host", "source_path").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT shipper_host, source_path FROM access_lines"


def group_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines per shipper host and source."""
    return group_count(_t(spark, data_dir, "access_lines"), "shipper_host", "source_path")


GROUP_COUNT_JOB_SQL = "SELECT shipper_host, source_path, count(*) AS n FROM access_lines GROUP BY 1, 2"


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of topic records."""
    return _t(spark, data_dir, "topic_records").agg(F.count(F.lit(1)).alias("n"))


COUNT_ROWS_SQL = "SELECT count(*) AS n FROM topic_records"


def sum_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total characters of all access-log lines (an associative sum)."""
    return _t(spark, data_dir, "access_lines").agg(F.sum(F.length("line")).cast("bigint").alias("total_chars"))


SUM_REDUCE_SQL = "SELECT CAST(sum(length(line)) AS BIGINT) AS total_chars FROM access_lines"


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post records joined to their account's current profile (many posts to one profile)."""
    rec = _t(spark, data_dir, "topic_records")
    profiles = profile_table(latest_per_key(rec.where(F.col("topic") == "profiles")))
    posts = decode_posts(rec).withColumn("account", account_handle(F.col("account")))
    return posts.join(profiles, "account", "inner").select("partition", "offset", "id", "account", "display_name",
                                                           "followers")


def _join_inner_sql() -> str:
    from eventide.plans.profiles import PROFILES_CTE
    from eventide.plans.topics import POSTS_CTE
    return f"""WITH {POSTS_CTE}, {PROFILES_CTE}
SELECT p."partition", p."offset", p.id, split_part(p.account, '@', 1) AS account, f.display_name, f.followers
FROM posts p JOIN profiles f ON split_part(p.account, '@', 1) = f.account"""


JOIN_INNER_SQL = _join_inner_sql()


def join_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and tweets per account side by side, accounts on either side (full outer join)."""
    rec = _t(spark, data_dir, "topic_records")
    p = decode_posts(rec).select(account_handle(F.col("account")).alias("account")).where("account IS NOT NULL")
    t = decode_tweets(rec).select(F.col("screen_name").alias("account")).where("account IS NOT NULL")
    pc = group_count(p, "account", name="n_posts")
    tc = group_count(t, "account", name="n_tweets")
    return pc.join(tc, "account", "full")


JOIN_OUTER_SQL = """
WITH p AS (SELECT split_part(json_extract_string(decode(value), '$.account.acct'), '@', 1) AS account FROM topic_records
           WHERE topic = 'posts' AND value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
t AS (SELECT json_extract_string(decode(value), '$.user.screen_name') AS account FROM topic_records
      WHERE topic = 'tweets' AND value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
pc AS (SELECT account, count(*) AS n_posts FROM p WHERE account IS NOT NULL GROUP BY 1),
tc AS (SELECT account, count(*) AS n_tweets FROM t WHERE account IS NOT NULL GROUP BY 1)
SELECT coalesce(pc.account, tc.account) AS account, n_posts, n_tweets FROM pc FULL OUTER JOIN tc ON pc.account = tc.account"""


def observed_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, parsed lines and bytes observed while the parsed log is written (one pass)."""
    prepare(spark)
    out = work_dir(spark, "observed")
    parsed = A.parse_access_log(_t(spark, data_dir, "access_lines"))
    watched, obs = B.observed_totals(parsed, "parse", n_lines=F.count(F.lit(1)), n_ok=F.count_if("ok"),
                                     total_bytes=F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint"))
    watched.write.parquet(out)
    got = obs.get
    return spark.createDataFrame([(int(got["n_lines"]), int(got["n_ok"]), int(got["total_bytes"]))],
                                 "n_lines bigint, n_ok bigint, total_bytes bigint")


def _observed_sql() -> str:
    from eventide.plans.access import PARSE_CTE
    return f"""WITH {PARSE_CTE}
SELECT count(*) AS n_lines, count(*) FILTER (WHERE ok) AS n_ok, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM parsed"""


OBSERVED_COUNTERS_SQL = _observed_sql()


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container samples in total order by time then container (range-partitioned sort)."""
    return _t(spark, data_dir, "container_metrics").orderBy("sampled_at", "container_name", "host")


SORT_ROWS_SQL = "SELECT * FROM container_metrics ORDER BY sampled_at, container_name, host"


def head_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ad events by arrival."""
    return B.head_rows(_t(spark, data_dir, "ad_events"), n, [F.col("received_at"), F.col("value"), F.col("event_kind")])


HEAD_ROWS_SQL = "SELECT * FROM ad_events ORDER BY received_at, value, event_kind LIMIT 20"


def tail_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The last ad events by arrival, in arrival order."""
    return B.tail_rows(_t(spark, data_dir, "ad_events"), n, [F.col("received_at"), F.col("value"), F.col("event_kind")])


TAIL_ROWS_SQL = """SELECT * FROM (SELECT * FROM ad_events ORDER BY received_at DESC, value DESC, event_kind DESC LIMIT 20)
ORDER BY received_at, value, event_kind"""


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` longest log lines, ties broken by the line text."""
    lines = _t(spark, data_dir, "access_lines").select("line", F.length("line").alias("length"))
    return top_ranked(lines, k, [F.col("length").desc(), F.col("line")]).select("rank", "line", "length")


TOP_K_SQL = """SELECT CAST(row_number() OVER (ORDER BY length(line) DESC, line) AS INTEGER) AS rank, line,
CAST(length(line) AS INTEGER) AS length FROM access_lines ORDER BY length(line) DESC, line LIMIT 10"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression and click counters in one column, duplicates kept."""
    ev = _t(spark, data_dir, "ad_events")
    imps = ev.where(F.col("event_kind") == "impression").select("value", "ad_id")
    clicks = ev.where(F.col("event_kind") == "click").select("value", "ad_id")
    return imps.unionByName(clicks)


UNION_ALL_SQL = """SELECT value, ad_id FROM ad_events WHERE event_kind = 'impression'
UNION ALL SELECT value, ad_id FROM ad_events WHERE event_kind = 'click'"""


def intersect_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users seen both with an impression and with a click (distinct)."""
    ev = _t(spark, data_dir, "ad_events")
    a = ev.where(F.col("event_kind") == "impression").select("user_id")
    b = ev.where(F.col("event_kind") == "click").select("user_id")
    return a.intersect(b)


INTERSECT_DISTINCT_SQL = """SELECT user_id FROM ad_events WHERE event_kind = 'impression'
INTERSECT SELECT user_id FROM ad_events WHERE event_kind = 'click'"""


def random_bucket(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 11) -> DataFrame:
    """A reproducible bucket 0..n for each ad event from a seeded hash of its identity."""
    ev = _t(spark, data_dir, "ad_events")
    return ev.select("event_kind", "value", B.random_bucket(seed, n, ["event_kind", "value", "received_at"]).alias("bucket"))


def parse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number lines as vectors of doubles (non-numbers become null elements)."""
    lines = _t(spark, data_dir, "number_lines")
    return lines.select("line_id", B.parse_vector(F.col("value")).alias("vector"))


PARSE_VECTORS_SQL = r"""
SELECT line_id, list_transform(list_filter(regexp_split_to_array(trim(value), '\s+'), lambda p: p <> ''),
                               lambda p: TRY_CAST(p AS DOUBLE)) AS vector
FROM number_lines"""


def split_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token of each line, carrying the record's coordinates."""
    rec = _t(spark, data_dir, "topic_records").where(F.col("topic") == "lines")
    lines = rec.select("partition", "offset", utf8("value").alias("line"))
    return lines.select("partition", "offset", F.explode(split_spaces("line")).alias("word"))


SPLIT_EXPLODE_SQL = """SELECT "partition", "offset", unnest(string_split(decode(value), ' ')) AS word
FROM topic_records WHERE topic = 'lines' AND value IS NOT NULL"""
