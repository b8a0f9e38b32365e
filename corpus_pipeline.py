"""Turn raw documents into token ids for training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder of
the landed tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, contamination, language, simhash, templates
from eventide.llm.common import save
from eventide.sources.tables import read_table

#: Text a task encodes at a time.
BLOCK_BYTES = 4_000_000


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.keep_known(docs, language.train(docs))


def without_templates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that recur across documents out of the texts; every document stays."""
    shorter = templates.drop_recurring_lines(docs)
    changed = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return shorter.withColumn("n_chars", changed).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text they decode to."""
    path = bpe.default_ranks_path()
    # Written in between, so that no task needs a Python worker for each of the two at once.
    ids = save(bpe.encode(docs, path, block_bytes=BLOCK_BYTES), "token-ids")
    return bpe.decode(ids, path, to="text").withColumn("text", F.col("text").cast("string"))


STAGES = [
    ("language", known_language),
    ("line dedup", without_templates),
    ("near-duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result written before the next starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
