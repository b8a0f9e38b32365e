"""Topic records from a Kafka cluster or from landed record files, chosen the same way."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.sources.tables import stream_files
from eventide.sources.topics import RECORD_COLUMNS, offset_range, select_records

#: Offsets by topic and partition; -2 stands for the earliest and -1 for the latest.
Offsets = Mapping[str, Mapping[int, int]]


def kafka_options(bootstrap: str, assign: Sequence[tuple[str, int]] | None = None,
                  subscribe: Sequence[str] | None = None, pattern: str | None = None,
                  start: Offsets | str | None = None, end: Offsets | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for exactly one way of choosing topics and an optional offset range.

    ``start`` may also be ``"earliest"`` or ``"latest"`` for all partitions.
    Kafka wants an offset for every partition of a topic that is named in ``start`` or ``end``.
    """
    if sum(x is not None for x in (assign, subscribe, pattern)) != 1:
        raise ValueError("give exactly one of assign, subscribe or pattern")
    options = {"kafka.bootstrap.servers": bootstrap}
    if assign is not None:
        partitions: dict[str, list[int]] = {}
        for topic, partition in assign:
            partitions.setdefault(topic, []).append(partition)
        options["assign"] = json.dumps(partitions)
    elif subscribe is not None:
        options["subscribe"] = ",".join(subscribe)
    else:
        options["subscribePattern"] = pattern
    for name, offsets in (("startingOffsets", start), ("endingOffsets", end)):
        if isinstance(offsets, str):
            options[name] = offsets
        elif offsets:
            options[name] = json.dumps({topic: {str(p): o for p, o in own.items()} for topic, own in offsets.items()})
    return options


def read_topics(spark: SparkSession, bootstrap: str | None = None, landed: str | None = None,
                assign: Sequence[tuple[str, int]] | None = None, subscribe: Sequence[str] | None = None,
                pattern: str | None = None, start: Offsets | str | None = None, end: Offsets | None = None,
                stream: bool = False) -> DataFrame:
    """Records from the brokers in ``bootstrap`` (their connector must be on the classpath) or the folder ``landed``.

    Exactly one of ``assign``, ``subscribe`` and ``pattern`` chooses the topics. ``start`` is inclusive and
    ``end`` exclusive; a stream has no end. ``"earliest"`` as ``start`` reads all partitions from their first record. Topics without offsets are read whole from landed files, and by
    Kafka's own defaults from a cluster: all records in batch, new ones in a stream.
    """
    if (bootstrap is None) == (landed is None):
        raise ValueError("give either bootstrap or landed")
    if stream and end:
        raise ValueError("a stream has no end offsets")
    if bootstrap is not None:
        reader = spark.readStream if stream else spark.read
        options = kafka_options(bootstrap, assign, subscribe, pattern, start, end)
        return reader.format("kafka").options(**options).load().select(*RECORD_COLUMNS)
    if start == "latest":
        raise ValueError("landed records have no latest start")
    files = stream_files(spark, landed) if stream else spark.read.parquet(landed)
    chosen = select_records(files, assign, subscribe, pattern).select(*RECORD_COLUMNS)
    start, end = {} if start in (None, "earliest") else start, end or {}
    ranged = sorted({*start, *end})
    parts = [offset_range(chosen, topic, start.get(topic), end.get(topic)) for topic in ranged]
    return reduce(DataFrame.unionAll, parts, chosen.where(~F.col("topic").isin(ranged))) if ranged else chosen
