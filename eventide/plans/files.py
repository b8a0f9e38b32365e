"""File round trips: every reader and writer exercised on the landed tables.

Each job writes a landed table in some file format to a fresh folder, reads it
back with the matching reader (batch or stream) and returns what was read.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.jsonx import utf8
from eventide.operators.bulk import bulk_load
from eventide.operators.posts import decode_posts
from eventide.session import prepare, table_name, work_dir
from eventide.sources import files as R
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.runner import append_files, run_available
from eventide.plans.models import TRAINING_SCHEMA

#: Log lines a file holds at most, so that it can be read as one value.
LINES_PER_FILE = 100_000


def scan_text(spark: SparkSession, data_dir: str, min_partitions: int = 4) -> DataFrame:
    """Access-log lines written as text files and read back, one row per line."""
    prepare(spark)
    out = work_dir(spark, "text")
    read_table(spark, data_dir, "access_lines").select(F.col("line").alias("value")).write.text(out)
    return R.read_text_lines(spark, out, min_partitions)


SCAN_TEXT_SQL = "SELECT line AS value FROM access_lines"


def _accounts_csv(spark: SparkSession, data_dir: str) -> str:
    out = work_dir(spark, "accounts-csv")
    bulk_load(read_table(spark, data_dir, "bulk_lines")).write.option("maxRecordsPerFile", LINES_PER_FILE) \
        .option("header", "true").option("escape", '"').csv(out)
    return out


def scan_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account index as CSV read back with header names; every column is text."""
    prepare(spark)
    return R.read_csv_header(spark, _accounts_csv(spark, data_dir))


def scan_csv_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types inferred from the account index written as CSV."""
    prepare(spark)
    return R.schema_report(R.read_csv_inferred(spark, _accounts_csv(spark, data_dir)))


def _accounts_text_sql() -> str:
    from eventide.plans.accounts import ACCOUNTS_CTE
    cols = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in
                     ["doc_id", "account_number", "balance", "firstname", "lastname", "age", "gender", "address",
                      "employer", "email", "city", "state"])
    return f"WITH {ACCOUNTS_CTE}\nSELECT {cols} FROM accounts"


SCAN_CSV_HEADER_SQL = _accounts_text_sql()


def scan_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training posts as ';'-separated CSV read back with the declared nine-column schema."""
    prepare(spark)
    out = work_dir(spark, "training-csv")
    read_table(spark, data_dir, "training_posts").write.option("maxRecordsPerFile", LINES_PER_FILE) \
        .option("header", "true").option("sep", ";").option("escape", '"').option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
        .csv(out)
    return R.read_csv_declared(spark, out, TRAINING_SCHEMA, sep=";")


SCAN_CSV_SCHEMA_SQL = "SELECT * FROM training_posts"


def scan_json_nested(spark: SparkSession, data_dir: str, language: str = "it") -> DataFrame:
    """Post payloads as JSON lines, schema inferred, filtered by language, nested account field."""
    prepare(spark)
    out = work_dir(spark, "posts-json")
    rec = read_table(spark, data_dir, "topic_records").where(F.col("topic") == "posts")
    posts = rec.select(utf8("value").alias("value")).where(F.col("value").isNotNull())
    posts.where(F.json_object_keys("value").isNotNull()).write.text(out)
    return R.read_json_nested(spark, out, f"language = '{language}'", "account.acct")


SCAN_JSON_NESTED_SQL = """
WITH raw AS (SELECT decode(value) AS v FROM topic_records WHERE topic = 'posts' AND value IS NOT NULL),
o AS (SELECT v FROM raw WHERE json_valid(v) AND json_type(v) = 'OBJECT')
SELECT json_extract_string(v, '$.account.acct') AS acct FROM o WHERE json_extract_string(v, '$.language') = 'it'"""


def scan_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings written in LIBSVM format and read back as label and features."""
    prepare(spark)
    out = work_dir(spark, "libsvm")
    e = read_table(spark, data_dir, "embeddings")
    e = e.where(F.col("embedding").isNotNull() & F.col("label").isNotNull()
                & ~F.exists("embedding", lambda x: x.isNull()))
    e.select(F.col("label").cast("double").alias("label"),
             array_to_vector(F.col("embedding").cast("array<double>")).alias("features")) \
        .write.format("libsvm").save(out)
    back = R.read_libsvm(spark, out)
    return back.select("label", vector_to_array("features").alias("features"))


def scan_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines written by source in files of bounded length, read back one record per file.

    A large source is spread over several tasks, and each file holds its lines in their order.
    """
    prepare(spark)
    out = work_dir(spark, "whole")
    lines = read_table(spark, data_dir, "access_lines")
    lines.select(F.col("line").alias("value"), F.regexp_replace("source_path", "[^A-Za-z0-9]+", "_").alias("src"),
                 F.monotonically_increasing_id().alias("place")) \
        .repartitionByRange("src", "place").sortWithinPartitions("src", "place").drop("place") \
        .write.partitionBy("src").option("maxRecordsPerFile", LINES_PER_FILE).text(out)
    return R.read_whole_files(spark, out)


def stream_text_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of text files landing in a folder, read as a stream into Parquet."""
    prepare(spark)
    out = work_dir(spark, "text-stream")
    read_table(spark, data_dir, "access_lines").select(F.col("line").alias("value")).write.text(f"{out}/in")
    append_files(R.stream_text(spark, f"{out}/in"), f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows")


STREAM_TEXT_DIR_SQL = "SELECT line AS value FROM access_lines"


def stream_csv_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container metric CSV files read as a stream with a declared schema."""
    prepare(spark)
    out = work_dir(spark, "csv-stream")
    m = read_table(spark, data_dir, "container_metrics")
    m.write.option("maxRecordsPerFile", LINES_PER_FILE).option("header", "true") \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(f"{out}/in")
    schema = ", ".join(f"{n} {t}" for n, t in m.dtypes)
    s = R.stream_csv(spark, f"{out}/in", schema)
    append_files(s, f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows")


STREAM_CSV_DIR_SQL = "SELECT * FROM container_metrics"


def stream_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forwarded records as JSON lines read as a stream with a declared schema."""
    prepare(spark)
    out = work_dir(spark, "jsonl-stream")
    t = read_table(spark, data_dir, "tagged_records")
    t.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{out}/in")
    s = R.stream_json_lines(spark, f"{out}/in", "tag string, time timestamp, record string")
    append_files(s, f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows")


STREAM_JSONL_SQL = "SELECT tag, time, record FROM tagged_records"


def stream_table_read(spark: SparkSession, data_dir: str, source: str | None = None,
                      target: str | None = None) -> DataFrame:
    """Stream from one named table into another, then read the target in batch."""
    prepare(spark)
    out = work_dir(spark, "table-stream")
    source, target = source or table_name("tagged_source", out), target or table_name("tagged_copy", out)
    spark.sql(f"CREATE TABLE {source} (tag string, time timestamp, record string) USING parquet LOCATION '{out}/src'")
    spark.sql(f"CREATE TABLE {target} (tag string, time timestamp, record string) USING parquet LOCATION '{out}/dst'")
    read_table(spark, data_dir, "tagged_records").select("tag", "time", "record").write.insertInto(source)
    q = (spark.readStream.table(source).writeStream.option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).toTable(target))
    from eventide.streaming.runner import finish
    finish(q)
    return spark.read.table(target)


STREAM_TABLE_READ_SQL = "SELECT tag, time, record FROM tagged_records"


def sink_files(spark: SparkSession, data_dir: str, fmt: str = "orc") -> DataFrame:
    """Decoded posts appended by a stream as JSON, CSV, ORC or Parquet files, then read back."""
    prepare(spark)
    out = work_dir(spark, f"sink-{fmt}")
    posts = decode_posts(stream_table(spark, data_dir, "topic_records"))
    rows = posts.select("partition", "offset", "id", "created_ts", "content")
    options = {"header": "true"} if fmt == "csv" else {}
    append_files(rows, f"{out}/rows", f"{out}/_checkpoint", fmt=fmt, options=options)
    reader = spark.read.schema("partition int, offset bigint, id string, created_ts timestamp, content string")
    return reader.options(**options).format(fmt).load(f"{out}/rows")


SINK_FILES_SQL = """
WITH raw AS (SELECT "partition", "offset", decode(value) AS v FROM topic_records WHERE topic = 'posts' AND value IS NOT NULL),
o AS (SELECT * FROM raw WHERE json_valid(v) AND json_type(v) = 'OBJECT')
SELECT "partition", "offset", json_extract_string(v, '$.id') AS id,
       CASE WHEN regexp_full_match(json_extract_string(v, '$.created_at'),
            '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
            THEN try_cast(json_extract_string(v, '$.created_at') AS TIMESTAMPTZ) END AS created_ts,
       json_extract_string(v, '$.content') AS content FROM o"""


def sink_preview(spark: SparkSession, data_dir: str, name: str = "tag_counts_preview") -> DataFrame:
    """Running tag counts exposed as an in-memory table (a small result by construction)."""
    prepare(spark)
    out = work_dir(spark, "preview")
    counts = stream_table(spark, data_dir, "tagged_records").groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    run_available(counts.writeStream.format("memory").queryName(name).outputMode("complete"), f"{out}/_checkpoint")
    return spark.table(name)


SINK_PREVIEW_SQL = "SELECT tag, count(*) AS n FROM tagged_records GROUP BY tag"


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row as one JSON value, null fields written as null."""
    prepare(spark)
    t = read_table(spark, data_dir, "training_posts")
    return t.select(F.col("id").alias("key"), F.to_json(F.struct(*t.columns), {"ignoreNullFields": "false"}).alias("value"))
