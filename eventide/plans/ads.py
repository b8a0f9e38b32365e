"""Ad impression and click jobs: joins by user and ad, windowed and watermarked counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators.lateness import drop_late
from eventide.operators.ordered import last_before, number_rows
from eventide.session import prepare, work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.arrivals import land_arrivals
from eventide.streaming.changes import running_table
from eventide.streaming.joins import click_after_join
from eventide.streaming.runner import read_batches

ARRIVAL = ["received_at", "value"]
DELAY = "30 minutes"
EVENT_SCHEMA = "event_kind string, event_ts timestamp, value bigint, user_id double, ad_id double, received_at timestamp"
PAIR_SCHEMA = "imp_value bigint, click_value bigint, user_id double, ad_id double, imp_ts timestamp, click_ts timestamp"
# Impressions or clicks of one user and ad that are joined at once.
BLOCK = 2000


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "ad_events")


def _sides(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Impressions and clicks, renamed apart (``imp_*`` and ``click_*``)."""
    imps = kept.where(F.col("event_kind") == "impression").select(
        F.col("value").alias("imp_value"), F.col("user_id").alias("imp_user"), F.col("ad_id").alias("imp_ad"),
        F.col("event_ts").alias("imp_ts"))
    clicks = kept.where(F.col("event_kind") == "click").select(
        F.col("value").alias("click_value"), F.col("user_id").alias("click_user"), F.col("ad_id").alias("click_ad"),
        F.col("event_ts").alias("click_ts"))
    return imps, clicks


def kept_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Impressions and clicks without those more than 30 minutes behind an earlier row of their own kind."""
    return _sides(drop_late(_events(spark, data_dir), "event_ts", ARRIVAL, DELAY, by=["event_kind"])[0])


def ad_click_join(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Impression-click pairs of the same user and ad with the click more than 10 s later.

    A stream marks the rows that came late, impressions and clicks each by their own order of
    arrival. Each batch then joins its kept rows with each other and with those kept before, and
    writes the new pairs. The stream resumes from its checkpoint, so rows that arrive between two
    runs on one folder meet the earlier ones; a retried batch rewrites its own pairs. With no
    upper time bound every pair is emitted, and all kept rows are read again by later batches.
    """
    prepare(spark)
    out = out_dir or work_dir(spark, "ad-click-join")
    join = lambda imps, clicks: click_after_join(imps, clicks, gap_seconds=10, delay=None, block=BLOCK)

    def pair(kept: DataFrame, batch_id: int) -> None:
        imps, clicks = _sides(kept)
        pairs = join(imps, clicks)
        if batch_id:
            landed = spark.read.schema(f"{EVENT_SCHEMA}, late boolean, batch bigint").parquet(f"{out}/landed/rows")
            earlier_imps, earlier_clicks = _sides(landed.where((F.col("batch") < batch_id) & ~F.col("late")))
            pairs = join(imps, clicks.unionByName(earlier_clicks)).unionByName(join(earlier_imps, clicks))
        pairs.select("imp_value", "click_value", F.col("imp_user").alias("user_id"), F.col("imp_ad").alias("ad_id"),
                     "imp_ts", "click_ts").write.mode("overwrite").parquet(f"{out}/pairs/batch={batch_id}")

    land_arrivals(stream_table(spark, data_dir, "ad_events"), f"{out}/landed", "event_ts", ARRIVAL, DELAY, ["event_kind"], then=pair)
    return read_batches(spark, f"{out}/pairs", PAIR_SCHEMA)


LATE_CTE = """
ev AS (SELECT *, max(event_ts) OVER (PARTITION BY event_kind ORDER BY received_at, value
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM ad_events),
kept AS (SELECT * FROM ev WHERE mb IS NULL OR event_ts >= mb - INTERVAL 30 MINUTE),
imps AS (SELECT value AS imp_value, user_id, ad_id, event_ts AS imp_ts FROM kept WHERE event_kind = 'impression'),
clicks AS (SELECT value AS click_value, user_id, ad_id, event_ts AS click_ts FROM kept WHERE event_kind = 'click')"""

AD_CLICK_JOIN_SQL = f"""WITH {LATE_CTE}
SELECT imp_value, click_value, imps.user_id, imps.ad_id, imp_ts, click_ts
FROM imps JOIN clicks ON imps.user_id = clicks.user_id AND imps.ad_id = clicks.ad_id
 AND click_ts > imp_ts + INTERVAL 10 SECOND"""


def ad_click_interval_join(spark: SparkSession, data_dir: str, within_hours: int = 1) -> DataFrame:
    """Each impression with its clicks within one hour (left outer: unmatched impressions kept).

    The range condition gets an equi-key: impressions carry their hour bucket and
    each click is copied to its own and the previous bucket, so a hot user and ad
    only compares rows at most two hours apart. Each click meets an impression
    through exactly one copy.
    """
    imps, clicks = kept_sides(spark, data_dir)
    hour = 3600 * within_hours
    ib = imps.withColumn("__b", F.floor(F.unix_micros("imp_ts") / (hour * 1_000_000)))
    cb = clicks.withColumn("__cb", F.floor(F.unix_micros("click_ts") / (hour * 1_000_000))).select(
        "*", F.explode(F.array(F.col("__cb"), F.col("__cb") - 1)).alias("__b")).drop("__cb")
    cond = ((ib["imp_user"] == cb["click_user"]) & (ib["imp_ad"] == cb["click_ad"]) & (ib["__b"] == cb["__b"])
            & (cb["click_ts"] >= ib["imp_ts"]) & (cb["click_ts"] <= ib["imp_ts"] + F.expr(f"INTERVAL {within_hours} HOURS")))
    j = ib.join(cb, cond, "left")
    return j.select("imp_value", "click_value", F.col("imp_user").alias("user_id"), F.col("imp_ad").alias("ad_id"),
                    "imp_ts", "click_ts")


AD_CLICK_INTERVAL_JOIN_SQL = f"""WITH {LATE_CTE}
SELECT imp_value, click_value, imps.user_id, imps.ad_id, imp_ts, click_ts
FROM imps LEFT JOIN clicks ON imps.user_id = clicks.user_id AND imps.ad_id = clicks.ad_id
 AND click_ts >= imp_ts AND click_ts <= imp_ts + INTERVAL 1 HOUR"""


def ad_click_window_join(spark: SparkSession, data_dir: str, size: str = "10 minutes") -> DataFrame:
    """Impression-click pairs of the same user and ad in the same tumbling window."""
    imps, clicks = kept_sides(spark, data_dir)
    iw = imps.withColumn("window_start", F.window("imp_ts", size).start)
    cw = clicks.withColumn("window_start", F.window("click_ts", size).start)
    cond = ((iw["imp_user"] == cw["click_user"]) & (iw["imp_ad"] == cw["click_ad"])
            & (iw["window_start"] == cw["window_start"]))
    j = iw.join(cw, cond, "inner")
    return j.select(iw["window_start"], "imp_value", "click_value", F.col("imp_user").alias("user_id"),
                    F.col("imp_ad").alias("ad_id"))


AD_CLICK_WINDOW_JOIN_SQL = f"""WITH {LATE_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, imp_ts) AS window_start, imp_value, click_value, imps.user_id, imps.ad_id
FROM imps JOIN clicks ON imps.user_id = clicks.user_id AND imps.ad_id = clicks.ad_id
 AND time_bucket(INTERVAL 10 MINUTE, imp_ts) = time_bucket(INTERVAL 10 MINUTE, click_ts)"""


WINDOW_SCHEMA = "ad_id double, window_start timestamp, window_end timestamp, n bigint"


def _count_by_hour(spark: SparkSession, data_dir: str, out: str) -> None:
    """Count impressions per ad and hour on a stream and write each hour's counts once it is complete.

    A batch adds its own counts. Then the hours that the watermark has passed with this
    batch are summed over all batches; later rows of those hours would be late.
    """
    def watermark(batch_id: int) -> int:
        seen = spark.read.parquet(f"{out}/seen/batch={batch_id}") if batch_id >= 0 else None
        found = seen.agg(F.unix_micros(F.max("seen") - F.expr(f"INTERVAL {DELAY}"))).first()[0] if seen else None
        return -(1 << 62) if found is None else found

    def count(kept: DataFrame, batch_id: int) -> None:
        counts = kept.groupBy("ad_id", F.window("event_ts", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n"))
        counts.select("ad_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n").write.mode(
            "overwrite").parquet(f"{out}/counts/batch={batch_id}")
        end = F.unix_micros("window_end")
        passed = read_batches(spark, f"{out}/counts", WINDOW_SCHEMA).where(
            (end > watermark(batch_id - 1)) & (end <= watermark(batch_id)))
        passed.groupBy("ad_id", "window_start", "window_end").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(
            f"{out}/complete/batch={batch_id}")

    prepare(spark)
    impressions = stream_table(spark, data_dir, "ad_events").where(F.col("event_kind") == "impression")
    land_arrivals(impressions, out, "event_ts", ARRIVAL, DELAY, ["event_kind"], then=count)


def ad_hourly_late_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Impressions per ad and hour from a stream under a 30-minute watermark, each hour written once.

    Rows more than 30 minutes behind the impressions received before them are
    dropped (see :func:`ad_late_report`). However the stream is cut into batches,
    the result is the same.
    """
    out = out_dir or work_dir(spark, "ad-hourly")
    _count_by_hour(spark, data_dir, out)
    return read_batches(spark, f"{out}/complete", WINDOW_SCHEMA)


def ad_late_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of impressions dropped as late by the hourly count."""
    out = out_dir or work_dir(spark, "ad-late")
    _count_by_hour(spark, data_dir, out)
    totals = read_batches(spark, f"{out}/seen", "event_kind string, seen timestamp, n_late bigint")
    return totals.agg(F.coalesce(F.max("n_late"), F.lit(0)).cast("bigint").alias("n_dropped"))


AD_HOURLY_LATE_COUNT_SQL = """
WITH ev AS (SELECT *, max(event_ts) OVER (ORDER BY received_at, value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
            FROM ad_events WHERE event_kind = 'impression'),
kept AS (SELECT * FROM ev WHERE mb IS NULL OR event_ts >= mb - INTERVAL 30 MINUTE),
c AS (SELECT ad_id, time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, count(*) AS n FROM kept GROUP BY 1, 2)
SELECT ad_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, n FROM c
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(event_ts) - INTERVAL 30 MINUTE FROM ad_events WHERE event_kind = 'impression')"""


AD_LATE_REPORT_SQL = """
WITH ev AS (SELECT *, max(event_ts) OVER (ORDER BY received_at, value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
            FROM ad_events WHERE event_kind = 'impression')
SELECT count(*) AS n_dropped FROM ev WHERE mb IS NOT NULL AND event_ts < mb - INTERVAL 30 MINUTE"""


def ad_tumbling_count(spark: SparkSession, data_dir: str, size: str = "10 minutes",
                      out_dir: str | None = None) -> DataFrame:
    """Running impressions per ad in 10-minute windows from a stream, no watermark."""
    prepare(spark)
    out = out_dir or work_dir(spark, "ad-tumbling")
    s = stream_table(spark, data_dir, "ad_events").where(F.col("event_kind") == "impression")
    counts = s.groupBy(F.window("event_ts", size).alias("w"), "ad_id").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ad_id", "n")
    return running_table(counts, ["window_start", "window_end", "ad_id"], f"{out}/result", f"{out}/_checkpoint")


AD_TUMBLING_COUNT_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_ts) + INTERVAL 10 MINUTE AS window_end, ad_id, count(*) AS n
FROM ad_events WHERE event_kind = 'impression' GROUP BY 1, 3"""


MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS


def _credited(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Events without copies, and the impressions that led to clicks with their number of clicks.

    A click belongs to the latest impression of its user and ad at or before it, no more than
    an hour earlier. Each row of a user and ad looks back to the last impression before it, block
    by block of a minute, so no impression is paired with every click of a busy user.
    """
    events = _events(spark, data_dir).dropDuplicates(["event_kind", "value"])
    click = F.col("event_kind") == "click"
    rows = events.where(F.col("user_id").isNotNull()).select(
        "user_id", "ad_id", "value", "event_ts", F.unix_micros("event_ts").alias("at"), click.cast("int").alias("click"),
        F.when(~click, F.struct("value", "event_ts")).alias("impression"))
    clicks = last_before(rows, ["user_id", "ad_id"], "at", "impression", "source", MINUTE_MICROS, ["click", "value"]).where("click = 1")
    recent = F.col("at") - F.unix_micros("source.event_ts") <= HOUR_MICROS
    return events, clicks.where(recent).groupBy("ad_id", "source").agg(F.count(F.lit(1)).alias("n_clicks"))


def ad_attribution_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad and UTC day its impressions, clicks, and clicks credited to that day's impressions, with the click rate."""
    events, credited = _credited(spark, data_dir)
    kind = lambda name: (F.col("event_kind") == name).cast("bigint")
    zero = F.lit(0).cast("bigint")
    seen = events.select("ad_id", F.to_date("event_ts").alias("day"), kind("impression").alias("impressions"), kind("click").alias("clicks"),
                         zero.alias("credited_clicks"), zero.alias("clicked_impressions"))
    led = credited.select("ad_id", F.to_date("source.event_ts").alias("day"), zero.alias("impressions"), zero.alias("clicks"),
                          F.col("n_clicks").alias("credited_clicks"), F.lit(1).cast("bigint").alias("clicked_impressions"))
    totals = seen.unionByName(led).groupBy("ad_id", "day").agg(*(F.sum(c).alias(c) for c in seen.columns[2:]))
    return totals.withColumn("click_rate", F.when(F.col("impressions") > 0, F.col("clicked_impressions") / F.col("impressions")))


CREDITED_CTE = """
e AS (SELECT DISTINCT event_kind, event_ts, value, user_id, ad_id FROM ad_events),
i AS (SELECT * FROM e WHERE event_kind = 'impression'),
c AS (SELECT * FROM e WHERE event_kind = 'click'),
pair AS (SELECT c.value AS click, i.value AS imp, i.ad_id, i.event_ts,
                row_number() OVER (PARTITION BY c.value ORDER BY i.event_ts DESC, i.value DESC) AS rn
         FROM c JOIN i ON c.user_id = i.user_id AND c.ad_id = i.ad_id AND i.event_ts BETWEEN c.event_ts - INTERVAL 1 HOUR AND c.event_ts),
credit AS (SELECT imp, ad_id, event_ts, count(*) AS n FROM pair WHERE rn = 1 GROUP BY 1, 2, 3)"""

AD_ATTRIBUTION_DAILY_SQL = f"""WITH {CREDITED_CTE},
d AS (SELECT ad_id, CAST(event_ts AS DATE) AS day, count(*) FILTER (WHERE event_kind = 'impression') AS impressions,
             count(*) FILTER (WHERE event_kind = 'click') AS clicks FROM e GROUP BY 1, 2),
l AS (SELECT ad_id, CAST(event_ts AS DATE) AS day, sum(n) AS credited, count(*) AS clicked FROM credit GROUP BY 1, 2)
SELECT d.ad_id, d.day, impressions, clicks, CAST(coalesce(credited, 0) AS BIGINT) AS credited_clicks,
       coalesce(clicked, 0) AS clicked_impressions, CASE WHEN impressions > 0 THEN coalesce(clicked, 0) / impressions END AS click_rate
FROM d LEFT JOIN l ON d.ad_id = l.ad_id AND d.day = l.day"""


def ad_exposure_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate of each ad by how often its user had seen it, the first time being 1."""
    events, credited = _credited(spark, data_dir)
    seen = events.where((F.col("event_kind") == "impression") & F.col("user_id").isNotNull()).select(
        "user_id", "ad_id", "value", F.unix_micros("event_ts").alias("at"))
    placed = number_rows(seen, ["user_id", "ad_id"], "at", "exposure", MINUTE_MICROS, ["value"])
    clicked = credited.select(F.col("source.value").alias("value"), F.lit(1).alias("clicked"))
    return placed.join(clicked, "value", "left").groupBy("ad_id", "exposure").agg(
        F.count(F.lit(1)).alias("impressions"), F.count("clicked").alias("clicked_impressions")).withColumn(
        "click_rate", F.col("clicked_impressions") / F.col("impressions"))


AD_EXPOSURE_RESPONSE_SQL = f"""WITH {CREDITED_CTE},
p AS (SELECT ad_id, value, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY event_ts, value) AS exposure FROM i WHERE user_id IS NOT NULL)
SELECT p.ad_id, exposure, count(*) AS impressions, count(credit.imp) AS clicked_impressions, count(credit.imp) / count(*) AS click_rate
FROM p LEFT JOIN credit ON p.value = credit.imp GROUP BY 1, 2"""
