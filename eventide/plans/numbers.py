"""Jobs over the numbers topic and free-form number lines: primes, digits, factors, joins."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.jsonx import is_json_object, utf8
from eventide.functions.numbers import filter_prime, last_digit, prime_factors_int
from eventide.session import prepare, ship_code, work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.changes import ChangeTable, running_table
from eventide.streaming.runner import append_files, finish


def numbers_of(records: DataFrame) -> DataFrame:
    """``partition, offset, number`` for numbers-topic records whose JSON field
    ``number`` is an integer within 64 bits; any other value drops the record."""
    rec = records.where((F.col("topic") == "numbers") & is_json_object(utf8("value")))
    parsed = rec.select("partition", "offset", F.from_json(utf8("value"), "number bigint").alias("d"))
    return parsed.select("partition", "offset", F.col("d.number").alias("number")).where(F.col("number").isNotNull())


def primes_with_digit(numbers: DataFrame) -> DataFrame:
    """Records whose absolute value is prime, with the last digit of the number as text."""
    return filter_prime(numbers, "number").withColumn("last_digit", last_digit(F.col("number")))


NUMBERS_CTE = """
nums AS (
  SELECT "partition", "offset", TRY_CAST(json_extract(decode(value), '$.number') AS BIGINT) AS number
  FROM topic_records
  WHERE topic = 'numbers' AND value IS NOT NULL AND json_valid(decode(value))
    AND json_type(decode(value), '$.number') IN ('BIGINT', 'UBIGINT')
),
num_ok AS (SELECT * FROM nums WHERE number IS NOT NULL),
primes AS (
  SELECT "partition", "offset", number, right(CAST(number AS VARCHAR), 1) AS last_digit FROM num_ok
  WHERE abs(number) >= 2 AND NOT EXISTS (
    SELECT 1 FROM range(2, CAST(floor(sqrt(abs(number))) AS BIGINT) + 1) r(d) WHERE abs(number) % r.d = 0)
)"""


def _prime_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    ship_code(spark)
    return primes_with_digit(numbers_of(stream_table(spark, data_dir, "topic_records")))


def prime_filter_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prime numbers (by absolute value) of the numbers topic, from a stream, with last digit."""
    out = out_dir or work_dir(spark, "primes")
    append_files(_prime_stream(spark, data_dir), f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows").select("partition", "offset", "number", "last_digit")


PRIME_FILTER_STREAM_SQL = f"WITH {NUMBERS_CTE}\nSELECT * FROM primes"


def prime_digit_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running count of primes by last digit over the whole topic."""
    out = out_dir or work_dir(spark, "prime-digits")
    counts = _prime_stream(spark, data_dir).groupBy("last_digit").agg(F.count(F.lit(1)).alias("n"))
    return running_table(counts, ["last_digit"], f"{out}/result", f"{out}/_checkpoint")


PRIME_DIGIT_COUNT_SQL = f"WITH {NUMBERS_CTE}\nSELECT last_digit, count(*) AS n FROM primes GROUP BY 1"

# The two statements run concurrently over the streaming view of primes.
PRIME_VIEW_QUERIES = {
    "by_digit": "SELECT last_digit, count(*) AS n FROM primes GROUP BY last_digit",
    "total": "SELECT CAST(NULL AS STRING) AS last_digit, count(*) AS n FROM primes",
}


def prime_sql_views(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two SQL statements over one streaming view, started together, one checkpoint each."""
    out = out_dir or work_dir(spark, "prime-views")
    _prime_stream(spark, data_dir).createOrReplaceTempView("primes")
    tables = {name: ChangeTable(f"{out}/{name}", ["last_digit"]) for name in PRIME_VIEW_QUERIES}
    started = [spark.sql(sql).writeStream.outputMode("update").foreachBatch(tables[name].write)
               .option("checkpointLocation", f"{out}/_checkpoint_{name}").trigger(availableNow=True).start()
               for name, sql in PRIME_VIEW_QUERIES.items()]
    for q in started:
        finish(q)
    parts = [table.read(spark).select(F.lit(name).alias("query"), "last_digit", "n") for name, table in tables.items()]
    return parts[0].unionByName(parts[1])


PRIME_SQL_VIEWS_SQL = f"""WITH {NUMBERS_CTE}
SELECT 'by_digit' AS query, last_digit, count(*) AS n FROM primes GROUP BY 2
UNION ALL SELECT 'total', NULL, count(*) FROM primes"""


def clean_number_list(lines: DataFrame, col: str = "value") -> DataFrame:
    """Distinct 32-bit integers of free-form lines; every non-integer piece leaves one null."""
    pieces = lines.select(F.explode(F.split(F.col(col), r"\s+")).alias("p")).where(F.col("p") != "")
    value = F.when(F.col("p").rlike(r"^-?[0-9]+$"), F.col("p").try_cast("int"))
    return pieces.select(value.alias("value")).distinct()


def number_list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct integers of the number lines (nulls first)."""
    prepare(spark)
    return clean_number_list(read_table(spark, data_dir, "number_lines")).orderBy(F.col("value").asc_nulls_first())


CLEAN_CTE = r"""
pieces AS (SELECT unnest(regexp_split_to_array(value, '\s+')) AS p FROM number_lines),
clean AS (SELECT DISTINCT CASE WHEN regexp_full_match(p, '-?[0-9]+') THEN TRY_CAST(p AS INTEGER) END AS value
          FROM pieces WHERE p <> '')"""

NUMBER_LIST_CLEAN_SQL = f"WITH {CLEAN_CTE}\nSELECT value FROM clean ORDER BY value NULLS FIRST"


def prime_join_static(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream of numbers joined to the static cleaned list; both key columns kept."""
    prepare(spark)
    out = out_dir or work_dir(spark, "number-join")
    static = clean_number_list(read_table(spark, data_dir, "number_lines")).where(F.col("value").isNotNull())
    stream = numbers_of(stream_table(spark, data_dir, "topic_records"))
    joined = stream.join(static, stream["number"] == static["value"], "inner")
    append_files(joined.select("partition", "offset", "number", "value"), f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows").select("partition", "offset", "number", "value")


PRIME_JOIN_STATIC_SQL = f"""WITH {NUMBERS_CTE}, {CLEAN_CTE}
SELECT "partition", "offset", number, value FROM num_ok JOIN clean ON num_ok.number = clean.value"""


def _factor_rows(batches):
    for pdf in batches:
        rows = []
        for part, off, num in zip(pdf["partition"], pdf["offset"], pdf["number"]):
            for pos, f in enumerate(prime_factors_int(int(num))):
                rows.append((part, off, pos, num, f))
        yield pd.DataFrame(rows, columns=["partition", "offset", "pos", "number", "factor"]).astype(
            {"partition": "int32", "offset": "int64", "pos": "int32", "number": "int64", "factor": "int64"})


def prime_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prime factors with multiplicity (ascending, 0-based position) of every number.

    Factoring is per-number arithmetic with no SQL form, so it runs in Arrow
    batches on the executors (trial division by small primes, then Pollard's rho
    for what is left), one output row per factor.
    """
    prepare(spark)
    ship_code(spark)
    nums = numbers_of(read_table(spark, data_dir, "topic_records")).where(F.col("number") >= 2)
    return nums.mapInPandas(_factor_rows, "partition int, offset bigint, pos int, number bigint, factor bigint")


PRIME_FACTORS_SQL = f"""WITH RECURSIVE {NUMBERS_CTE.strip()},
s("partition", "offset", number, rem, d, factor) AS (
  SELECT "partition", "offset", number, number, CAST(2 AS BIGINT), CAST(NULL AS BIGINT) FROM num_ok WHERE number >= 2
  UNION ALL
  SELECT "partition", "offset", number,
         CASE WHEN d * d > rem THEN 1 WHEN rem % d = 0 THEN rem // d ELSE rem END,
         CASE WHEN d * d > rem OR rem % d = 0 THEN d ELSE d + 1 END,
         CASE WHEN d * d > rem THEN rem WHEN rem % d = 0 THEN d END
  FROM s WHERE rem > 1
)
SELECT "partition", "offset", CAST(row_number() OVER (PARTITION BY "partition", "offset" ORDER BY factor) - 1 AS INTEGER) AS pos,
       number, factor FROM s WHERE factor IS NOT NULL"""
