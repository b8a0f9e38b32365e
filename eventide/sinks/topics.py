"""Publish records to a topic.

With ``bootstrap`` set the records go to a Kafka cluster (the connector must be
on the classpath); otherwise the topic is a folder of record files in the broker
row schema, appended exactly once per micro-batch through the file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.streaming.runner import append_files, run_available

TOPIC_FILE_COLUMNS = ["key", "value", "topic", "headers"]


def with_headers(df: DataFrame, **headers) -> DataFrame:
    """Attach record headers (name -> column) as ``array<struct<key, value binary>>``."""
    items = [F.struct(F.lit(k).alias("key"), c.cast("string").cast("binary").alias("value"))
             for k, c in headers.items()]
    return df.withColumn("headers", F.array(*items))


def publish_stream(records: DataFrame, target: str, checkpoint: str,
                   bootstrap: str | None = None) -> StreamingQuery:
    """Publish a stream of records (``key``, ``value``, ``topic`` and optional ``headers``)."""
    cols = [c for c in TOPIC_FILE_COLUMNS if c in records.columns]
    records = records.select(*cols)
    if bootstrap:
        writer = (records.writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap)
                  .option("includeHeaders", "true"))
        return run_available(writer, checkpoint)
    return append_files(records, target, checkpoint)


def publish_batch(records: DataFrame, target: str, bootstrap: str | None = None) -> None:
    """Publish a batch of records; in folder form each call appends new files."""
    cols = [c for c in TOPIC_FILE_COLUMNS if c in records.columns]
    records = records.select(*cols)
    if bootstrap:
        records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).save()
    else:
        records.write.mode("append").parquet(target)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Read a folder topic back (batch)."""
    return spark.read.parquet(target)


def header_text(name: str):
    """Column with the UTF-8 text of one record header."""
    return F.decode(F.filter(F.col("headers"), lambda h: h["key"] == name)[0]["value"], "UTF-8")
