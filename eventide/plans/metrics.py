"""Container metric jobs: rollups, alerts and descriptive statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators.relational import (change_from_previous, field_stats, histogram_edges, histogram_even,
                                           summary_stats)
from eventide.session import prepare, work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.changes import running_table


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "container_metrics")


def container_metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per container and minute with the change in average CPU from its previous minute."""
    m = _metrics(spark, data_dir)
    per_min = m.groupBy("container_name", F.date_trunc("minute", "sampled_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("n_samples"), F.avg("cpu_pct").alias("avg_cpu"), F.max("cpu_pct").alias("max_cpu"),
        F.max("mem_bytes").alias("max_mem_bytes"))
    return change_from_previous(per_min, "container_name", "minute", "avg_cpu", "cpu_change")


CONTAINER_METRICS_ROLLUP_SQL = """
WITH m AS (
  SELECT container_name, date_trunc('minute', sampled_at) AS minute, count(*) AS n_samples, avg(cpu_pct) AS avg_cpu,
         max(cpu_pct) AS max_cpu, max(mem_bytes) AS max_mem_bytes
  FROM container_metrics GROUP BY 1, 2
)
SELECT *, avg_cpu - lag(avg_cpu) OVER (PARTITION BY container_name ORDER BY minute) AS cpu_change FROM m"""


def cpu_threshold_alert(spark: SparkSession, data_dir: str, bound: float = 90.0, size: str = "5 minutes",
                        out_dir: str | None = None) -> DataFrame:
    """Alert rows for container windows whose mean CPU is above ``bound``, from a stream.

    The windowed average is kept as streaming state, so the final result equals the
    batch one whatever the arrival order; state is one row per container and window.
    The averages are stored and compared when read, so an alert goes when its average falls.
    """
    prepare(spark)
    out = out_dir or work_dir(spark, "cpu-alert")
    s = stream_table(spark, data_dir, "container_metrics")
    agg = s.groupBy("container_name", F.window("sampled_at", size).alias("w")).agg(F.avg("cpu_pct").alias("avg_cpu"))
    averages = agg.select("container_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_cpu")
    return running_table(averages, ["container_name", "window_start", "window_end"], f"{out}/result",
                         f"{out}/_checkpoint").where(F.col("avg_cpu") > bound)


CPU_THRESHOLD_ALERT_SQL = """
SELECT container_name, time_bucket(INTERVAL 5 MINUTE, sampled_at) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, sampled_at) + INTERVAL 5 MINUTE AS window_end, avg(cpu_pct) AS avg_cpu
FROM container_metrics GROUP BY 1, 2 HAVING avg(cpu_pct) > 90.0"""


def metrics_field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness and range of every column of the container metrics."""
    return field_stats(_metrics(spark, data_dir))


def cpu_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, extremes and population variance / deviation of CPU."""
    return summary_stats(_metrics(spark, data_dir), "cpu_pct")


CPU_SUMMARY_STATS_SQL = """
SELECT count(cpu_pct) AS n, avg(cpu_pct) AS mean, min(cpu_pct) AS min, max(cpu_pct) AS max,
       var_pop(cpu_pct) AS var_pop, stddev_pop(cpu_pct) AS stddev_pop FROM container_metrics"""


def cpu_histogram_even(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """CPU histogram in ``n`` equal-width buckets from the minimum to the maximum."""
    return histogram_even(_metrics(spark, data_dir), "cpu_pct", n)


CPU_HISTOGRAM_EVEN_SQL = """
WITH v AS (SELECT cpu_pct AS v FROM container_metrics WHERE cpu_pct IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
idx AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 10)) AS INTEGER), 9) END AS bucket
        FROM v, b),
c AS (SELECT bucket, count(*) AS n FROM idx GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bucket, lo + i * (hi - lo) / 10 AS lower, lo + (i + 1) * (hi - lo) / 10 AS upper
      FROM b, range(10) t(i) WHERE lo IS NOT NULL)
SELECT g.bucket, lower, upper, coalesce(c.n, 0) AS n FROM g LEFT JOIN c ON g.bucket = c.bucket"""

# Memory bucket edges in bytes, ascending.
DEFAULT_MEM_EDGES = (0, 1e8, 5e8, 1e9, 2e9, 4e9, 8e9)


def mem_histogram_edges(spark: SparkSession, data_dir: str, edges=DEFAULT_MEM_EDGES) -> DataFrame:
    """Memory histogram over the given edges; values outside them are dropped."""
    return histogram_edges(_metrics(spark, data_dir), "mem_bytes", edges)


MEM_HISTOGRAM_EDGES_SQL = """
WITH e AS (SELECT * FROM (VALUES (0, 0.0, 1e8), (1, 1e8, 5e8), (2, 5e8, 1e9), (3, 1e9, 2e9), (4, 2e9, 4e9), (5, 4e9, 8e9))
           t(bucket, lower, upper)),
c AS (SELECT e.bucket, count(m.mem_bytes) AS n FROM e LEFT JOIN container_metrics m
      ON m.mem_bytes >= e.lower AND (m.mem_bytes < e.upper OR (e.bucket = 5 AND m.mem_bytes = e.upper))
      GROUP BY e.bucket)
SELECT CAST(e.bucket AS INTEGER) AS bucket, CAST(e.lower AS DOUBLE) AS lower, CAST(e.upper AS DOUBLE) AS upper, c.n
FROM e JOIN c ON e.bucket = c.bucket"""


def _field_sql(name: str, text: str) -> str:
    return (f"SELECT '{name}' AS field, count(*) AS n_rows, count(*) - count({name}) AS n_null, "
            f"count(DISTINCT {name}) AS n_distinct, {text.format(f'min({name})')} AS min_value, "
            f"{text.format(f'max({name})')} AS max_value FROM container_metrics")


METRICS_FIELD_STATS_SQL = "\nUNION ALL ".join([
    _field_sql("sampled_at", "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"),
    _field_sql("container_name", "{}"),
    _field_sql("host", "{}"),
    _field_sql("cpu_pct", "CAST({} AS VARCHAR)"),
    _field_sql("mem_bytes", "CAST({} AS VARCHAR)"),
    _field_sql("net_in_bytes", "CAST({} AS VARCHAR)"),
    _field_sql("net_out_bytes", "CAST({} AS VARCHAR)"),
])
