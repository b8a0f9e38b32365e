"""Event-time and arrival-time window counts over streams of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _seconds(spec: str) -> float:
    n, unit = spec.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return float(n) * scale


def sliding_counts(words: DataFrame, ts: str, key: str, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Counts per key in half-open sliding windows [start, start + size), epoch-aligned.

    No watermark: every row counts and every window stays updatable, so state
    grows with the number of (window, key) pairs; add ``withWatermark`` upstream
    to bound it when late rows may be dropped.
    """
    if _seconds(slide) > _seconds(size):
        raise ValueError(f"slide {slide} is longer than the window {size}")
    g = words.groupBy(F.window(ts, size, slide).alias("w"), key).agg(F.count(F.lit(1)).alias("n"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "n")


def trailing_counts(words: DataFrame, ts: str, key: str, size: str = "30 seconds", every: str = "10 seconds") -> DataFrame:
    """For each multiple T of ``every``, counts over the right-closed window (T - size, T].

    Spark windows are left-closed, so the time is moved back by one microsecond
    (the timestamp resolution) before bucketing: ts in (T - size, T] exactly when
    ts - 1us is in [T - size, T). Keys at zero produce no row.
    """
    shifted = F.col(ts) - F.expr("INTERVAL 1 MICROSECOND")
    g = words.groupBy(F.window(shifted, size, every).alias("w"), key).agg(F.count(F.lit(1)).alias("n"))
    return g.select(F.col("w.end").alias("window_end"), key, "n")
