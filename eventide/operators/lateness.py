"""Which rows arrived too late, judged row by row in arrival order, without a single ordered task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

DAY_SECONDS = 86_400


def watermark_before(df: DataFrame, event_ts: str, arrival: Sequence[str], name: str = "max_before",
                     by: Sequence[str] = ()) -> DataFrame:
    """Add the largest ``event_ts`` among rows of the same ``by`` that arrived earlier (null for the first).

    Arrival order is ``arrival``: a timestamp, then columns that break ties. A global
    running maximum would sort everything in one task. Instead it runs inside each second
    of arrival, over the seconds of a day and over the days, so that no task orders more
    than one row a day beyond its own second or day.
    """
    def so_far(column: str, order: Sequence[str], *inside: str):
        return F.max(column).over(Window.partitionBy(*by, *inside).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))

    rows = df.withColumn("__second", F.unix_seconds(F.col(arrival[0])))
    seconds = rows.groupBy(*by, "__second").agg(F.max(event_ts).alias("__last")).withColumn(
        "__day", F.floor(F.col("__second") / DAY_SECONDS))
    days = seconds.groupBy(*by, "__day").agg(F.max("__last").alias("__last")).withColumn("__days", so_far("__last", ["__day"]))
    earlier = seconds.withColumn("__seconds", so_far("__last", ["__second"], "__day")).join(
        days.drop("__last"), [*by, "__day"]).select(*by, "__second", F.greatest("__seconds", "__days").alias("__earlier"))
    inner = rows.withColumn("__inside", so_far(event_ts, arrival, "__second"))
    return inner.join(earlier, [*by, "__second"], "left").select(
        *df.columns, F.greatest("__inside", "__earlier").alias(name))


def mark_late(df: DataFrame, event_ts: str, arrival: Sequence[str], delay: str, by: Sequence[str] = (),
              seen: DataFrame | None = None) -> DataFrame:
    """Add ``late``: whether ``event_ts`` is more than ``delay`` before the largest one that arrived earlier.

    Only rows of the same ``by`` count. ``seen`` (``by`` columns and ``seen``) holds the largest
    event time of each among rows received before all of ``df``.
    """
    marked = watermark_before(df, event_ts, arrival, by=by)
    if seen is not None:
        marked = marked.join(seen.select(*by, "seen"), list(by), "left").withColumn("max_before", F.greatest("max_before", "seen"))
    late = F.coalesce(F.col(event_ts) < F.col("max_before") - F.expr(f"INTERVAL {delay}"), F.lit(False))
    return marked.select(*df.columns, late.alias("late"))


def drop_late(df: DataFrame, event_ts: str, arrival: Sequence[str], delay: str,
              by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Kept and late rows, as :func:`mark_late` tells them apart."""
    marked = mark_late(df, event_ts, arrival, delay, by)
    return marked.where(~F.col("late")).drop("late"), marked.where("late").drop("late")
