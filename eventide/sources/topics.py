"""Topics in the broker's record schema.

A topic is a DataFrame with ``key binary, value binary, topic string,
partition int, offset long, timestamp timestamp, timestampType int``. The same
functions work on a Kafka source (``format("kafka")``) or on landed record
files with that schema; these helpers never assume which.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.jsonx import utf8

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

EARLIEST = -2
LATEST = -1


def records_of(df: DataFrame, topic: str) -> DataFrame:
    """Records of one topic; the predicate pushes into the scan."""
    return df.where(F.col("topic") == topic)


def decode_records(df: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text next to the record coordinates."""
    return df.select("topic", "partition", "offset",
                     utf8("key").alias("key_text"), utf8("value").alias("value_text"),
                     "timestamp")


def value_text(df: DataFrame, topic: str) -> DataFrame:
    """Records of a topic with their value decoded, keeping coordinates and time."""
    return records_of(df, topic).select(
        "partition", "offset", "timestamp",
        utf8("key").alias("key_text"), utf8("value").alias("value_text"))


def select_records(df: DataFrame, assign: Sequence[tuple[str, int]] | None = None,
                   subscribe: Sequence[str] | None = None,
                   pattern: str | None = None) -> DataFrame:
    """Exactly one of a (topic, partition) assignment, a topic list or a topic regex.

    The pattern must match the whole topic name, case-sensitively.
    """
    given = [x is not None for x in (assign, subscribe, pattern)]
    if sum(given) != 1:
        raise ValueError("give exactly one of assign, subscribe or pattern")
    if assign is not None:
        cond: Column = F.lit(False)
        for topic, partition in assign:
            cond = cond | ((F.col("topic") == topic) & (F.col("partition") == partition))
        return df.where(cond)
    if subscribe is not None:
        return df.where(F.col("topic").isin(list(subscribe)))
    return df.where(F.col("topic").rlike(rf"^(?:{pattern})\z"))


def offset_range(df: DataFrame, topic: str, start: Mapping[int, int] | None = None,
                 end: Mapping[int, int] | None = None) -> DataFrame:
    """Records of a topic with start <= offset < end per partition.

    -2 means earliest and -1 latest; a partition missing from a map uses earliest
    for the start and latest (past the last record) for the end.
    """
    start = dict(start or {})
    end = dict(end or {})
    lo: Column = F.lit(None).cast("bigint")
    hi: Column = F.lit(None).cast("bigint")
    for partition, offset in start.items():
        if offset not in (EARLIEST, LATEST) and offset < 0:
            raise ValueError(f"bad start offset {offset}")
        if offset == LATEST:
            # Latest as a start reads nothing that already exists.
            lo = F.when(F.col("partition") == partition, F.lit(1 << 62)).otherwise(lo)
        elif offset != EARLIEST:
            lo = F.when(F.col("partition") == partition, F.lit(offset)).otherwise(lo)
    for partition, offset in end.items():
        if offset == EARLIEST:
            hi = F.when(F.col("partition") == partition, F.lit(-1)).otherwise(hi)
        elif offset != LATEST:
            hi = F.when(F.col("partition") == partition, F.lit(offset)).otherwise(hi)
    cond = (F.col("topic") == topic) & (lo.isNull() | (F.col("offset") >= lo)) & (hi.isNull() | (F.col("offset") < hi))
    return df.where(cond).select(*RECORD_COLUMNS)
