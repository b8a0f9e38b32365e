"""Drop recurring lines with a template tree of fixed depth.

A line's place in the tree is its number of words and its first words, numbers
masked. Only leaves that many documents reach are looked at further. There a line
that recurs as it is, numbers aside, is its own template. In the others a word
stays if many documents have it at that position and becomes a variable field if
not; lines with enough fixed words share the resulting template. Of every template
that recurs across documents the first line stays and the others are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import save
from eventide.sources.tables import read_table

#: Leading words on the path to a leaf.
DEPTH = 3
#: Documents a template must occur in before it counts as recurring.
MIN_DOCS = 10
#: Share of words that must be fixed for lines to share a template.
MIN_FIXED = 0.6
FIELD = "[^ ]*[0-9][^ ]*"


def recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``id, key, no, first`` of lines whose template occurs in ``min_docs`` documents or more.

    ``docs`` has ``id, key, text``. ``first`` marks the one line of each template with the smallest id and number.
    """
    lines = docs.select("id", "key", F.posexplode(F.split("text", "\n")).alias("no", "line")).where("line != ''")
    lead = F.regexp_replace(F.substring_index("line", " ", DEPTH), FIELD, "*")
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    lines = lines.withColumn("leaf", F.xxhash64(spaces, lead))
    busy = lines.select("leaf", "id").distinct().groupBy("leaf").count().where(F.col("count") >= min_docs).select("leaf")
    reached = save(lines.join(busy, "leaf", "left_semi").select(
        "id", "key", "no", "leaf", F.regexp_replace("line", FIELD, "*").alias("line")).withColumn(
        "shape", F.xxhash64("line")), "lines")

    shapes = reached.select("leaf", "shape", "id").distinct().groupBy("leaf", "shape").agg(F.count("*").alias("docs"))
    rare = reached.groupBy("leaf", "shape").agg(F.any_value("line").alias("line")).join(
        shapes.where(F.col("docs") < min_docs), ["leaf", "shape"])
    words = rare.select("leaf", "shape", "docs", F.posexplode(F.split("line", " ")).alias("at", "word"))
    fixed = words.groupBy("leaf", "at", "word").agg(F.sum("docs").alias("n")).where(F.col("n") >= min_docs)
    general = words.join(fixed, ["leaf", "at", "word"], "left").groupBy("leaf", "shape").agg(
        F.avg(F.col("n").isNotNull().cast("int")).alias("share"),
        F.sum(F.when(F.col("n").isNotNull(), F.xxhash64("at", "word").cast("decimal(38,0)"))).alias("kept"))
    general = general.where(F.col("share") >= MIN_FIXED).select("leaf", "shape", F.xxhash64("leaf", "kept").alias("template"))
    named = shapes.where(F.col("docs") >= min_docs).select("leaf", "shape", F.col("shape").alias("template")).union(general)
    placed = reached.drop("line").join(named, ["leaf", "shape"])
    found = placed.select("leaf", "template", "id").distinct().groupBy("leaf", "template").count().where(
        F.col("count") >= min_docs).join(placed.groupBy("leaf", "template").agg(
            F.min(F.struct("id", "no", "key")).alias("least")), ["leaf", "template"]).select("leaf", "template", "least")
    return placed.join(found, ["leaf", "template"]).select(
        "id", "key", "no", F.struct("id", "no", "key").eqNullSafe(F.col("least")).alias("first"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_docs: int = MIN_DOCS) -> DataFrame:
    """All rows and columns of ``docs`` with recurring lines taken out of the text, and ``n_dropped``.

    Lines end at line feeds; empty lines stay. A null text stays null. Rows with equal id and text are one document.
    """
    key = F.coalesce(F.xxhash64(text_col), F.lit(0))
    found = recurring_lines(docs.select(F.col(id_col).alias("id"), key.alias("key"), F.col(text_col).alias("text")), min_docs)
    dropped = found.where("not first").groupBy(F.col("id").alias("_eventide_id"), F.col("key").alias("_eventide_key")).agg(
        F.array_sort(F.collect_set("no")).alias("_eventide_nos"))
    # One byte per line up to the last dropped one; a byte is found without walking a list.
    marks = F.transform("_eventide_nos", lambda no, i: F.concat(F.repeat(F.lit("0"), (
        no - F.when(i > 0, F.get("_eventide_nos", i - 1)).otherwise(-1) - 1).cast("int")), F.lit("1")))
    dropped = dropped.select("_eventide_id", "_eventide_key", F.size("_eventide_nos").cast("long").alias("_eventide_n"), F.array_join(marks, "").cast("binary").alias("_eventide_marks"))
    joined = docs.withColumn("_eventide_own", key).join(
        dropped, F.col(id_col).eqNullSafe(F.col("_eventide_id")) & (F.col("_eventide_own") == F.col("_eventide_key")), "left")
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: F.substring("_eventide_marks", i + 1, F.lit(1)) != F.lit(b"1")), "\n")
    text = F.when(F.col("_eventide_n").isNull(), F.col(text_col)).otherwise(kept)
    return joined.withColumn(text_col, text).withColumn("n_dropped", F.coalesce("_eventide_n", F.lit(0))).drop(
        "_eventide_own", "_eventide_id", "_eventide_key", "_eventide_n", "_eventide_marks")


def documents_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_dropped", "text")
