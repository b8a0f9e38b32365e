"""Dictionary terms found in texts by a hash join, whatever the size of the dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

#: A run of letters and digits, or another character that isn't white space.
PIECE = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"
EDGE = r"[\p{L}\p{N}]"


def _heads(pieces: Column) -> Column:
    """Every piece, and every piece with the next one."""
    pairs = F.transform(pieces, lambda p, i: F.concat_ws(" ", p, F.get(pieces, i + 1)))
    return F.array_distinct(F.concat(pieces, pairs))


def find_terms(texts: DataFrame, keys: Sequence[str], text: str, terms: DataFrame) -> DataFrame:
    """``keys, begin, end, chunk, label`` for every term in every text.

    From left to right the longest term at each position is taken, if no letter or digit
    stands next to it; matches don't overlap. Case counts. Positions count characters from 0,
    ``end`` is exclusive. ``keys`` identify a text. ``terms`` has ``term`` and ``label``; of
    several labels the first counts, and terms without a visible character are left out.

    Texts meet terms in a join on the first two pieces of a term (or its only one), so a
    text is searched for the few terms that may be in it, with one pattern made from them.
    """
    keys = list(keys)
    own = F.regexp_extract_all("term", F.lit(PIECE), 0)
    terms = terms.groupBy("term").agg(F.min("label").alias("label")).select(
        F.concat_ws(" ", F.get(own, 0), F.get(own, 1)).alias("head"), "term", "label").where("head != ''")
    pieces = texts.select(*keys, F.regexp_extract_all(text, F.lit(PIECE), 0).alias("__pieces"))
    heads = pieces.select(*keys, F.explode(_heads(F.col("__pieces"))).alias("head"))
    likely = heads.join(terms, "head").groupBy(*keys).agg(F.collect_set(F.struct("term", "label")).alias("terms"))

    longest_first = F.array_sort(F.transform("terms", lambda t: F.struct((-F.length(t["term"])).alias("size"), t["term"].alias("term"))))
    quoted = F.transform(longest_first, lambda t: F.regexp_replace(t["term"], r"([^\p{L}\p{N}])", r"\\$1"))
    # Each match starts where the last one ended and begins with the text in between, so lengths add up to positions.
    pattern = F.concat(F.lit(rf"\G[\s\S]*?(?<!{EDGE})("), F.array_join(quoted, "|"), F.lit(rf")(?!{EDGE})"))
    found = texts.select(*keys, F.col(text).alias("__text")).join(likely, keys).withColumn("__pattern", pattern).select(
        *keys, F.map_from_entries("terms").alias("labels"), F.posexplode(F.arrays_zip(
            F.regexp_extract_all("__text", F.col("__pattern"), 0).alias("whole"),
            F.regexp_extract_all("__text", F.col("__pattern"), 1).alias("chunk"))).alias("__no", "match"))
    end = F.sum(F.length("match.whole")).over(Window.partitionBy(*keys).orderBy("__no")).cast("int")
    return found.withColumn("end", end).select(
        *keys, (F.col("end") - F.length("match.chunk")).alias("begin"), "end", F.col("match.chunk").alias("chunk"),
        F.element_at("labels", F.col("match.chunk")).alias("label"))
