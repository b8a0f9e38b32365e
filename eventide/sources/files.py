"""File inputs: text, CSV (header, inferred or declared schema), JSON, LIBSVM, whole files, file streams.

CSV fields may hold line breaks inside quotes, for which Spark reads each file in one
task. Pass ``line_breaks=False`` for files without them, which lets it split large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_text_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One ``value`` row per line; ``min_partitions`` splits the input at least that finely."""
    df = spark.read.text(path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def read_csv_header(spark: SparkSession, path: str, sep: str = ",", line_breaks: bool = True) -> DataFrame:
    """Column names from the header; every column a string."""
    return spark.read.option("header", "true").option("sep", sep).option("multiLine", line_breaks) \
        .option("escape", '"').csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", line_breaks: bool = True) -> DataFrame:
    """Column types inferred from the data (an extra pass over the files)."""
    return spark.read.option("header", "true").option("inferSchema", "true").option("sep", sep) \
        .option("multiLine", line_breaks).option("escape", '"').csv(path)


def schema_report(df: DataFrame) -> DataFrame:
    """``column, type`` for each column of a DataFrame, in order."""
    return df.sparkSession.createDataFrame([(i, n, t) for i, (n, t) in enumerate(df.dtypes)],
                                           "position int, column string, type string")


def read_csv_declared(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True,
                      line_breaks: bool = True) -> DataFrame:
    """Columns bound by position to a declared schema; a header line is skipped, not used."""
    return spark.read.schema(schema).option("header", str(header).lower()).option("sep", sep) \
        .option("multiLine", line_breaks).option("escape", '"').option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(path)


def read_json_nested(spark: SparkSession, path: str, where: str, field: str) -> DataFrame:
    """JSON lines with an inferred schema, filtered, projecting one nested field."""
    return spark.read.json(path).where(where).select(F.col(field))


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """``label`` and sparse ``features`` (file indices start at 1)."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One record per file: its path and its whole ``content``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))


def stream_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of lines from files landing in a folder (new files only, not appends)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def stream_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", fmt: str = "csv",
               line_breaks: bool = True) -> DataFrame:
    """Stream of delimited files with a declared schema; ``fmt`` may also be ``orc`` or ``parquet``."""
    reader = spark.readStream.schema(schema)
    if fmt == "csv":
        return reader.option("sep", sep).option("header", "true").option("multiLine", line_breaks) \
            .option("escape", '"').csv(path)
    return reader.format(fmt).load(path)


def stream_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream of JSON-lines files with a declared schema; the checkpoint keeps the read position."""
    return spark.readStream.schema(schema).json(path)
