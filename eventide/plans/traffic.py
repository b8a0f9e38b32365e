"""Visitors and traffic of the web servers: sessions, unusual hours and popular pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventide.operators.accesslog import parse_access_log
from eventide.operators.relational import attach_row
from eventide.plans.access import PARSE_CTE
from eventide.session import land, prepare
from eventide.sources.tables import read_table

#: A pause this long between two requests of a client starts a new session.
GAP_SECONDS = 30 * 60


def _requests(spark: SparkSession, data_dir: str, once: bool = False) -> DataFrame:
    """Parsed requests; with ``once`` a line that was delivered again counts once."""
    prepare(spark)
    lines = read_table(spark, data_dir, "access_lines")
    return parse_access_log(lines.distinct() if once else lines).where("ok")


def _page(path: str) -> Column:
    """A path without its query string."""
    return F.substring_index(path, "?", 1)


def access_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Each client's requests grouped into sessions, with length, traffic, errors, entry and exit page.

    Requests are first summed up per client and stretch of time as long as the gap. Two
    requests of one stretch always belong together, so only these sums are put in order to find
    the pauses: a client that sends a third of all requests has 48 of them a day.
    """
    r = _requests(spark, data_dir, once=True).select(
        "client", "ts", _page("path").alias("page"), "bytes", (F.col("status") >= 400).alias("error"))
    moment = F.struct("ts", "page")
    parts = r.groupBy("client", F.floor(F.unix_micros("ts") / (gap_seconds * 1_000_000)).alias("part")).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
        F.count_if("error").alias("errors"), F.min_by("page", moment).alias("entry"), F.max_by("page", moment).alias("exit"))
    order = Window.partitionBy("client").orderBy("part")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order))
    opened = parts.withColumn("opens", F.coalesce(pause >= gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    return opened.withColumn("session", F.sum("opens").over(order)).groupBy("client", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("n_requests"),
        F.sum("bytes").alias("bytes"), F.sum("errors").alias("n_errors"), F.min_by("entry", "part").alias("entry_path"),
        F.max_by("exit", "part").alias("exit_path")).drop("session")


ACCESS_SESSIONS_SQL = f"""WITH {PARSE_CTE},
r AS (SELECT client, ts, split_part(path, '?', 1) AS page, bytes, status
      FROM (SELECT DISTINCT * FROM parsed WHERE ok)),
o AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS opens,
             row_number() OVER w AS no FROM r WINDOW w AS (PARTITION BY client ORDER BY ts, page NULLS FIRST)),
s AS (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY client ORDER BY no) AS session FROM o)
SELECT client, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE status >= 400) AS n_errors, arg_min_null(page, no) AS entry_path, arg_max_null(page, no) AS exit_path
FROM s GROUP BY client, session"""


def access_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each server and hour against the median of the same hour on the seven days before.

    Hours without visits count as 0. An hour is a spike above twice and a drop below half the usual.
    """
    hourly = land(_requests(spark, data_dir).groupBy("shipper_host", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits")), "hourly-visits")
    span = hourly.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    grid = attach_row(hourly.select("shipper_host").distinct(), span).select(
        "shipper_host", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    full = grid.join(hourly, ["shipper_host", "hour"], "left").withColumn("visits", F.coalesce("visits", F.lit(0)).cast("bigint"))
    order = Window.partitionBy("shipper_host").orderBy("hour")
    week = F.array(*(F.lag("visits", 24 * day).over(order) for day in range(1, 8)))
    usual = full.withColumn("week", week).withColumn("expected", F.when(F.col("week")[6].isNotNull(), F.sort_array("week")[3]))
    verdict = (F.when(F.col("expected").isNull(), "unknown").when(F.col("visits") > 2 * F.col("expected"), "spike")
               .when(2 * F.col("visits") < F.col("expected"), "drop").otherwise("normal"))
    return usual.select("shipper_host", "hour", "visits", "expected", verdict.alias("verdict"))


ACCESS_TRAFFIC_ANOMALIES_SQL = f"""WITH {PARSE_CTE},
h AS (SELECT shipper_host, date_trunc('hour', ts) AS hour, count(*) AS visits FROM parsed WHERE ok GROUP BY 1, 2),
g AS (SELECT shipper_host, unnest(generate_series((SELECT min(hour) FROM h), (SELECT max(hour) FROM h), INTERVAL 1 HOUR)) AS hour
      FROM (SELECT DISTINCT shipper_host FROM h)),
f AS (SELECT g.shipper_host, g.hour, coalesce(visits, 0) AS visits FROM g LEFT JOIN h ON g.shipper_host = h.shipper_host AND g.hour = h.hour),
m AS (SELECT f.shipper_host, f.hour, any_value(f.visits) AS visits, CASE WHEN count(p.hour) = 7 THEN CAST(median(p.visits) AS BIGINT) END AS expected
      FROM f LEFT JOIN f p ON f.shipper_host = p.shipper_host AND p.hour < f.hour AND p.hour >= f.hour - INTERVAL 7 DAY
                              AND hour(p.hour) = hour(f.hour) GROUP BY 1, 2)
SELECT *, CASE WHEN expected IS NULL THEN 'unknown' WHEN visits > 2 * expected THEN 'spike'
               WHEN 2 * visits < expected THEN 'drop' ELSE 'normal' END AS verdict FROM m"""


def access_top_paths_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths of each UTC day with the bytes they sent; query strings don't tell pages apart."""
    r = _requests(spark, data_dir).where(F.col("path").isNotNull())
    counts = r.groupBy(F.to_date("ts").alias("day"), _page("path").alias("path")).agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    order = Window.partitionBy("day").orderBy(F.col("requests").desc(), "path")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("day", "rank", "path", "requests", "bytes")


ACCESS_TOP_PATHS_DAILY_SQL = f"""WITH {PARSE_CTE},
c AS (SELECT CAST(ts AS DATE) AS day, split_part(path, '?', 1) AS path, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
      FROM parsed WHERE ok AND path IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, path, requests, bytes
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, path) AS rank FROM c) WHERE rank <= 10"""
