"""A durable archive of topic records by topic and day, in which each record is stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.sources.topics import RECORD_COLUMNS
from eventide.streaming.runner import path_exists

#: What tells one record from another, however often it is read.
IDENTITY = ["topic", "partition", "offset"]
SCHEMA = ("key binary, value binary, partition int, offset bigint, timestamp timestamp, timestampType int, "
          "topic string, day date")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived records with ``day``, the UTC date of their timestamp; filters on topic and day skip folders."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(path)


def archive_records(records: DataFrame, path: str) -> None:
    """Add records that the archive doesn't hold yet.

    What is there is looked up by identity among the days and offsets that ``records`` span.
    So a batch can be written again after a crash, also one that was half written, and a
    replay under a new checkpoint adds nothing. One writer may be at work at a time.
    """
    spark = records.sparkSession
    records = records.select(*RECORD_COLUMNS, F.to_date("timestamp").alias("day")).persist()
    try:
        new = records.dropDuplicates(IDENTITY)
        if path_exists(spark, path):
            span = records.agg(F.min("day"), F.max("day"), F.min("offset"), F.max("offset")).first()
            stored = read_archive(spark, path).where(
                (F.col("day").isNull() | F.col("day").between(span[0], span[1])) & F.col("offset").between(span[2], span[3]))
            new = new.join(stored.select(*IDENTITY), IDENTITY, "left_anti")
        # Rebalancing gives a day few files, but a busy one as many as it needs.
        new.hint("rebalance", "topic", "day").write.mode("append").partitionBy("topic", "day").parquet(path)
    finally:
        records.unpersist()
