"""Landed Parquet tables, read in batch or as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


# Bytes per micro-batch when a table is read as a stream; bounds what a batch and a
# ``foreachBatch`` writer hold, however large the landed table is.
BYTES_PER_TRIGGER = 64 << 30


def stream_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files: those of a folder, or a single one.

    A file stream needs a folder, so a single file is read from its own with a glob that matches nothing else.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BYTES_PER_TRIGGER))
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table."""
    return stream_files(spark, table_path(data_dir, name), max_files_per_trigger)


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
