"""Run streaming queries to completion and write their results durably.

Every query takes an explicit checkpoint folder, so a restart resumes where the
previous run committed: nothing is lost and nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as needed, then stop."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    return finish(writer.start())


def append_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None, options: dict | None = None) -> StreamingQuery:
    """Append a stream to files; the file sink's commit log makes retries exactly-once."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("path", path)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer, checkpoint)


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   mode: str = "append") -> StreamingQuery:
    """Call ``fn(batch, batch_id)`` per micro-batch; ``fn`` must make retries harmless."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(fn)
    return run_available(writer, checkpoint)


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What batches wrote under ``path/batch=<id>``; no rows if there was none yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


def for_each_row(stream: DataFrame, writer, checkpoint: str) -> StreamingQuery:
    """Executor-side row sink: ``writer`` has ``open(partition_id, epoch_id)``, ``process(row)``
    and ``close(error)``; it should batch its own writes (never connect per row)."""
    return run_available(stream.writeStream.foreach(writer), checkpoint)
