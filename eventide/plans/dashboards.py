"""Dashboard series beyond the basic counts: network rates, status classes, hashtag trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.functions.jsonx import is_json_object, utf8
from eventide.functions.times import parse_iso_instant
from eventide.operators.accesslog import parse_access_log
from eventide.operators.ordered import next_row
from eventide.operators.tags import parse_container_logs
from eventide.session import prepare
from eventide.sources.tables import read_table

# One block of a container's series per day of samples (in microseconds).
DAY_MICROS = 86_400_000_000


def container_net_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per second in and out between consecutive samples of each container on each host.

    The network counters are cumulative; a value lower than the previous one
    means the counter restarted from zero, so the new value itself is the
    traffic since the restart. The first sample of a series has no rate, and a
    sample delivered twice counts once. Samples with the same time are ordered by
    their counters. The
    previous sample is found with the blocked ordered step (a container can hold
    a large share of all samples), by looking for the "next" row in reverse time.
    """
    prepare(spark)
    m = read_table(spark, data_dir, "container_metrics").select(
        "container_name", "host", "sampled_at", "net_in_bytes", "net_out_bytes").distinct()
    m = m.withColumns({"__rev": -F.unix_micros("sampled_at"), "__tie_in": -F.col("net_in_bytes"),
                       "__tie_out": -F.col("net_out_bytes")})
    prev = next_row(m, ["container_name", "host"], "__rev", ["net_in_bytes", "net_out_bytes"],
                    prefix="prev_", block=DAY_MICROS, ties=["__tie_in", "__tie_out"])
    secs = (F.col("prev___rev") - F.col("__rev")) / 1e6

    def rate(c: str):
        delta = F.when(F.col(c) >= F.col(f"prev_{c}"), F.col(c) - F.col(f"prev_{c}")).otherwise(F.col(c))
        return F.when(F.col("prev___rev").isNotNull() & (secs > 0), delta / secs)
    return prev.select("container_name", "host", "sampled_at", rate("net_in_bytes").alias("in_rate"),
                       rate("net_out_bytes").alias("out_rate"))


CONTAINER_NET_RATES_SQL = """
WITH s AS (SELECT container_name, host, sampled_at, net_in_bytes, net_out_bytes,
                  lag(sampled_at) OVER w AS pt, lag(net_in_bytes) OVER w AS pin, lag(net_out_bytes) OVER w AS pout
           FROM (SELECT DISTINCT container_name, host, sampled_at, net_in_bytes, net_out_bytes FROM container_metrics)
           WINDOW w AS (PARTITION BY container_name, host ORDER BY sampled_at, net_in_bytes, net_out_bytes)),
d AS (SELECT *, (epoch_us(sampled_at) - epoch_us(pt)) / 1e6 AS secs FROM s)
SELECT container_name, host, sampled_at,
       CASE WHEN pt IS NOT NULL AND secs > 0 THEN
            (CASE WHEN net_in_bytes >= pin THEN net_in_bytes - pin ELSE net_in_bytes END) / secs END AS in_rate,
       CASE WHEN pt IS NOT NULL AND secs > 0 THEN
            (CASE WHEN net_out_bytes >= pout THEN net_out_bytes - pout ELSE net_out_bytes END) / secs END AS out_rate
FROM d"""


def access_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests per serving host, UTC hour and status class (2xx ... 5xx, other)."""
    prepare(spark)
    ok = parse_access_log(read_table(spark, data_dir, "access_lines")).where("ok")
    cls = (F.when((F.col("status") >= 100) & (F.col("status") < 600),
                  F.concat((F.col("status") / 100).cast("int").cast("string"), F.lit("xx")))
           .otherwise("other"))
    return ok.groupBy("shipper_host", F.date_trunc("hour", "ts").alias("hour"), cls.alias("status_class")).agg(
        F.count(F.lit(1)).alias("n"))


def _status_sql() -> str:
    from eventide.plans.access import PARSE_CTE
    return f"""WITH {PARSE_CTE}
SELECT shipper_host, date_trunc('hour', ts) AS hour,
       CASE WHEN status >= 100 AND status < 600 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END AS status_class,
       count(*) AS n
FROM parsed WHERE ok GROUP BY 1, 2, 3"""


ACCESS_STATUS_HOURLY_SQL = _status_sql()


def post_hashtag_trends(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags per UTC day of post creation (each post counts once per tag).

    Counting is one aggregate per (day, tag); ranking then works on those
    aggregated rows, one small window per day.
    """
    prepare(spark)
    rec = read_table(spark, data_dir, "topic_records").where((F.col("topic") == "posts") & F.col("value").isNotNull())
    text = utf8("value")
    posts = rec.where(is_json_object(text)).select(
        F.from_json(text, "created_at string, tags array<string>").alias("d"))
    tagged = posts.select(F.to_date(parse_iso_instant("d.created_at")).alias("day"),
                          F.explode(F.array_distinct("d.tags")).alias("tag")).where("day IS NOT NULL AND tag IS NOT NULL")
    counts = tagged.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("n_posts"))
    w = Window.partitionBy("day").orderBy(F.col("n_posts").desc(), F.col("tag"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "tag", "n_posts")


POST_HASHTAG_TRENDS_SQL = """
WITH raw AS (SELECT decode(value) AS v FROM topic_records WHERE topic = 'posts' AND value IS NOT NULL),
o AS (SELECT v FROM raw WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
p AS (SELECT CASE WHEN regexp_full_match(json_extract_string(v, '$.created_at'),
                  '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
             THEN CAST(try_cast(json_extract_string(v, '$.created_at') AS TIMESTAMPTZ) AS DATE) END AS day,
             list_distinct(CAST(json_extract(v, '$.tags') AS VARCHAR[])) AS tags FROM o),
t AS (SELECT day, unnest(tags) AS tag FROM p WHERE day IS NOT NULL),
c AS (SELECT day, tag, count(*) AS n_posts FROM t WHERE tag IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, tag, n_posts FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_posts DESC, tag) AS rank FROM c) WHERE rank <= 10"""


def container_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples and log records of each container side by side per UTC hour; hours with only one of them stay."""
    prepare(spark)
    samples = read_table(spark, data_dir, "container_metrics").groupBy(
        "container_name", F.date_trunc("hour", "sampled_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_samples"), F.avg("cpu_pct").alias("avg_cpu"), F.max("mem_bytes").alias("max_mem_bytes"))
    logs = parse_container_logs(read_table(spark, data_dir, "tagged_records")).where(F.col("container_name").isNotNull())
    logs = logs.groupBy(F.regexp_replace("container_name", "^/", "").alias("container_name"), F.date_trunc("hour", "time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_logs"), F.count_if(F.col("level") == "error").alias("n_errors"), F.max("latency_ms").alias("max_latency_ms"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return samples.join(logs, ["container_name", "hour"], "full").select(
        "container_name", "hour", count("n_samples"), "avg_cpu", "max_mem_bytes", count("n_logs"), count("n_errors"), "max_latency_ms")


def _health_sql() -> str:
    from eventide.plans.tagged import DOCKER_CTE
    return f"""WITH {DOCKER_CTE},
s AS (SELECT container_name, date_trunc('hour', sampled_at) AS hour, count(*) AS n_samples, avg(cpu_pct) AS avg_cpu, max(mem_bytes) AS max_mem_bytes
      FROM container_metrics GROUP BY 1, 2),
l AS (SELECT regexp_replace(container_name, '^/', '') AS container_name, date_trunc('hour', time) AS hour, count(*) AS n_logs,
             count(*) FILTER (WHERE level = 'error') AS n_errors, max(latency_ms) AS max_latency_ms
      FROM docker WHERE container_name IS NOT NULL GROUP BY 1, 2)
SELECT container_name, hour, coalesce(n_samples, 0) AS n_samples, avg_cpu, max_mem_bytes, coalesce(n_logs, 0) AS n_logs,
       coalesce(n_errors, 0) AS n_errors, max_latency_ms
FROM s FULL OUTER JOIN l USING (container_name, hour)"""


CONTAINER_HEALTH_HOURLY_SQL = _health_sql()
