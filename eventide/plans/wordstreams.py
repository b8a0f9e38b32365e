"""Word-count jobs over the lines topic: windows, per-batch counts, seeds, changelogs, pipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.jsonx import utf8
from eventide.functions.text import split_non_word, split_spaces
from eventide.session import prepare, table_name, work_dir
from eventide.sinks.topics import header_text, publish_stream, read_published, with_headers
from eventide.sources.tables import stream_table
from eventide.streaming.changes import added_table, running_table
from eventide.streaming.runner import finish, for_each_batch
from eventide.streaming.windows import sliding_counts, trailing_counts


def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    rec = stream_table(spark, data_dir, "topic_records").where(F.col("topic") == "lines")
    return rec.select("partition", "offset", "timestamp", utf8("key").alias("key_text"), utf8("value").alias("line"))


LINES_CTE = """
lines AS (SELECT "partition", "offset", "timestamp", decode(key) AS key_text, decode(value) AS line
          FROM topic_records WHERE topic = 'lines'),
words AS (SELECT "timestamp", unnest(string_split(line, ' ')) AS word FROM lines WHERE line IS NOT NULL)"""


def word_sliding_count(spark: SparkSession, data_dir: str, size: str = "10 seconds", slide: str = "5 seconds",
                       out_dir: str | None = None) -> DataFrame:
    """Words per 10-second window sliding every 5 seconds, on record time."""
    out = out_dir or work_dir(spark, "sliding")
    words = _line_stream(spark, data_dir).select("timestamp", F.explode(split_spaces("line")).alias("word"))
    counts = lambda rows: sliding_counts(rows, "timestamp", "word", size, slide)
    return added_table(words, counts, ["window_start", "window_end", "word"], f"{out}/result", f"{out}/_checkpoint").orderBy(
        "window_start", "word")


WORD_SLIDING_COUNT_SQL = f"""WITH {LINES_CTE},
w AS (SELECT time_bucket(INTERVAL 5 SECOND, "timestamp") AS s, word FROM words
      UNION ALL SELECT time_bucket(INTERVAL 5 SECOND, "timestamp") - INTERVAL 5 SECOND, word FROM words)
SELECT s AS window_start, s + INTERVAL 10 SECOND AS window_end, word, count(*) AS n FROM w GROUP BY 1, 2, 3"""


def word_trailing_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every 10 seconds, the words that arrived in the last 30 seconds (right-closed)."""
    out = out_dir or work_dir(spark, "trailing")
    words = _line_stream(spark, data_dir).select("timestamp", F.explode(split_spaces("line")).alias("word"))
    counts = lambda rows: trailing_counts(rows, "timestamp", "word")
    return added_table(words, counts, ["window_end", "word"], f"{out}/result", f"{out}/_checkpoint")


WORD_TRAILING_COUNT_SQL = f"""WITH {LINES_CTE},
e AS (SELECT time_bucket(INTERVAL 10 SECOND, "timestamp" - INTERVAL 1 MICROSECOND) + INTERVAL 10 SECOND AS t, word FROM words),
w AS (SELECT t AS window_end, word FROM e UNION ALL SELECT t + INTERVAL 10 SECOND, word FROM e
      UNION ALL SELECT t + INTERVAL 20 SECOND, word FROM e)
SELECT window_end, word, count(*) AS n FROM w GROUP BY 1, 2"""


def micro_batch_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts of each micro-batch on its own, tagged with the batch id (no carry-over)."""
    out = out_dir or work_dir(spark, "batch-words")
    words = _line_stream(spark, data_dir).select(F.explode(split_spaces("line")).alias("word"))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("n")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        counts.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")

    for_each_batch(words, write, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows").select("batch_id", "word", "n")


# A landed topic file is one micro-batch, numbered 0.
MICRO_BATCH_WORD_COUNT_SQL = f"""WITH {LINES_CTE}
SELECT CAST(0 AS BIGINT) AS batch_id, word, count(*) AS n FROM words GROUP BY word"""

DEFAULT_SEEDS = (("hello", 1), ("world", 1))


def seeded_word_count(spark: SparkSession, data_dir: str, seeds=DEFAULT_SEEDS, out_dir: str | None = None) -> DataFrame:
    """Running word counts that start from a table of initial counts; unseen seeds still appear.

    The stream keeps plain running counts; the seeds (summed per word) are added when
    the table is read.
    """
    out = out_dir or work_dir(spark, "seeded")
    seed_df = (spark.createDataFrame(list(seeds), "word string, count bigint")
               .groupBy("word").agg(F.sum("count").alias("seed")))
    words = _line_stream(spark, data_dir).select(F.explode(split_spaces("line")).alias("word"))
    counts = running_table(words.groupBy("word").agg(F.count(F.lit(1)).alias("c")), ["word"], f"{out}/result", f"{out}/_checkpoint")
    return counts.join(seed_df, "word", "full").select(
        "word", (F.coalesce("c", F.lit(0)) + F.coalesce("seed", F.lit(0))).cast("bigint").alias("n"))


SEEDED_WORD_COUNT_SQL = f"""WITH {LINES_CTE},
c AS (SELECT word, count(*) AS c FROM words GROUP BY 1),
s AS (SELECT * FROM (VALUES ('hello', 1), ('world', 1)) t(word, seed))
SELECT coalesce(c.word, s.word) AS word, CAST(coalesce(c.c, 0) + coalesce(s.seed, 0) AS BIGINT) AS n
FROM c FULL OUTER JOIN s ON c.word = s.word"""


def changelog_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts kept as streaming state; every changed count is published keyed by word.

    Update mode emits one record per changed word per micro-batch; each batch's
    updates land in their own folder (replaced on retry). The current count of a
    word is its update from the latest batch.
    """
    out = out_dir or work_dir(spark, "changelog-words")
    words = _line_stream(spark, data_dir).select(F.explode(split_non_word(F.lower("line"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        records = batch.select(F.encode("word", "UTF-8").alias("key"), F.col("n").cast("string").cast("binary").alias("value"),
                               F.lit("word-counts").alias("topic"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        records.write.mode("overwrite").parquet(f"{out}/topic/batch={batch_id}")

    for_each_batch(counts, write, f"{out}/_checkpoint", mode="update")
    pub = spark.read.parquet(f"{out}/topic")
    latest = pub.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    return latest.select(utf8("key").alias("word"), utf8("value").cast("bigint").alias("n"))


CHANGELOG_WORD_COUNT_SQL = """
WITH lines AS (SELECT lower(decode(value)) AS line FROM topic_records WHERE topic = 'lines' AND value IS NOT NULL),
w AS (SELECT CASE WHEN regexp_full_match(line, '[^a-zA-Z0-9_]+') THEN []
                  ELSE regexp_split_to_array(regexp_replace(line, '[^a-zA-Z0-9_]+$', ''), '[^a-zA-Z0-9_]+') END AS ws
      FROM lines)
SELECT word, count(*) AS n FROM (SELECT unnest(ws) AS word FROM w) GROUP BY word"""


# The statement run on each micro-batch; the batch's words are the view ``words``.
DEFAULT_BATCH_SQL = "SELECT word, count(*) AS n FROM words GROUP BY word"


def lines_batch_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_BATCH_SQL,
                    out_dir: str | None = None) -> DataFrame:
    """Run a SQL statement on the words of each micro-batch alone; results tagged by batch."""
    out = out_dir or work_dir(spark, "batch-sql")
    words = _line_stream(spark, data_dir).select(F.explode(split_spaces("line")).alias("word"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView("words")
        result = batch.sparkSession.sql(sql).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        result.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")

    for_each_batch(words, write, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows").drop("batch")


LINES_BATCH_SQL_SQL = f"""WITH {LINES_CTE}
SELECT word, count(*) AS n, CAST(0 AS BIGINT) AS batch_id FROM words GROUP BY word"""


def topic_upper_pipe(spark: SparkSession, data_dir: str, topic: str = "lines-upper",
                     out_dir: str | None = None) -> DataFrame:
    """Copy the lines topic to another topic with values upper-cased (full Unicode mapping)."""
    out = out_dir or work_dir(spark, "upper")
    lines = _line_stream(spark, data_dir)
    records = with_headers(lines, partition=F.col("partition"), offset=F.col("offset")).select(
        F.col("key_text").cast("binary").alias("key"), F.upper("line").cast("binary").alias("value"),
        F.lit(topic).alias("topic"), "headers")
    publish_stream(records, f"{out}/topic", f"{out}/_checkpoint")
    pub = read_published(spark, f"{out}/topic")
    return pub.select(header_text("partition").cast("int").alias("partition"),
                      header_text("offset").cast("bigint").alias("offset"),
                      utf8("key").alias("key_text"), utf8("value").alias("value_text"))


def topic_line_split(spark: SparkSession, data_dir: str, topic: str = "line-words",
                     out_dir: str | None = None) -> DataFrame:
    """One record per word of each line (Java-style non-word split), keeping the key."""
    out = out_dir or work_dir(spark, "line-split")
    lines = _line_stream(spark, data_dir)
    words = lines.select("partition", "offset", "key_text", F.posexplode(split_non_word("line")).alias("pos", "word"))
    records = with_headers(words, partition=F.col("partition"), offset=F.col("offset"), pos=F.col("pos")).select(
        F.col("key_text").cast("binary").alias("key"), F.col("word").cast("binary").alias("value"),
        F.lit(topic).alias("topic"), "headers")
    publish_stream(records, f"{out}/topic", f"{out}/_checkpoint")
    pub = read_published(spark, f"{out}/topic")
    return pub.select(header_text("partition").cast("int").alias("partition"),
                      header_text("offset").cast("bigint").alias("offset"),
                      header_text("pos").cast("int").alias("pos"),
                      utf8("key").alias("key_text"), utf8("value").alias("word"))


TOPIC_LINE_SPLIT_SQL = """
WITH lines AS (SELECT "partition", "offset", decode(key) AS key_text, decode(value) AS line
               FROM topic_records WHERE topic = 'lines' AND value IS NOT NULL),
w AS (SELECT "partition", "offset", key_text,
             CASE WHEN regexp_full_match(line, '[^a-zA-Z0-9_]+') THEN []
                  ELSE regexp_split_to_array(regexp_replace(line, '[^a-zA-Z0-9_]+$', ''), '[^a-zA-Z0-9_]+') END AS ws
      FROM lines)
SELECT "partition", "offset", CAST(i - 1 AS INTEGER) AS pos, key_text, ws[i] AS word
FROM w, range(1, len(ws) + 1) t(i)"""


def lines_table_sink(spark: SparkSession, data_dir: str, table: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Stream the lines topic into a named table, then count its records per partition in batch.

    The table is created if missing and never dropped; without a name, it gets one of its own for the output folder.
    """
    prepare(spark)
    out = out_dir or work_dir(spark, "lines-table")
    table = table or table_name("lines_records", out)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (key_text string, value_text string, partition int, offset bigint, "
              f"timestamp timestamp) USING parquet LOCATION '{out}/table'")
    lines = _line_stream(spark, data_dir).select("key_text", F.col("line").alias("value_text"), "partition",
                                                 "offset", "timestamp")
    finish(lines.writeStream.outputMode("append").option("checkpointLocation", f"{out}/_checkpoint")
           .trigger(availableNow=True).toTable(table))
    t = spark.read.table(table)
    return t.groupBy("partition").agg(F.count(F.lit(1)).alias("n_records"), F.min("offset").alias("min_offset"),
                                      F.max("offset").alias("max_offset"))


LINES_TABLE_SINK_SQL = """
SELECT "partition", count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset
FROM topic_records WHERE topic = 'lines' GROUP BY 1"""
