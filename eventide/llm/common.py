"""Shared steps: written intermediate tables, connected components, words in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import work_dir


def save(df: DataFrame, label: str) -> DataFrame:
    """Write a table under the shared folder and read it back.

    Later steps start from the files, so a lost executor costs them nothing and
    several of them can read the result without computing it again.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def column_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component``: the smallest node each linked node can reach.

    Alternates two steps until nothing changes. Each hangs a node's neighbours on
    the smallest node next to it: first the larger neighbours, then the smaller
    ones. Links stay distributed, each step writes its result, and the number of
    steps grows with the logarithm of the longest chain. Nodes without a link to
    another node are not returned.
    """
    high, low = F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    edges = save(links.select(high, low).where("u != v").distinct(), "links")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        large = save(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").union(least).distinct())
        edges = save(small, "links")
        before, state = state, _fingerprint(edges)
        if before == state:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
    return tuple(row)


def split_words(text: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words between ASCII white space, all rows' words in one array, with each row's start.

    Null counts as empty. White space is the space and the characters 9 to 13.
    """
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    lists = pc.ascii_split_whitespace(pc.fill_null(text, ""))
    starts = np.asarray(lists.offsets).astype(np.int64)
    flat = lists.flatten()
    keep = np.asarray(pc.greater(pc.binary_length(flat), 0))
    kept = np.concatenate([[0], np.cumsum(keep)])
    return kept[starts - starts[0]], flat if keep.all() else flat.filter(pa.array(keep))


def parts_by_size(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts in ``column`` have about ``size`` bytes together, unless one has more."""
    before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(before // size)) + 1
    for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(first, last - first)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start+size]`` one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


def in_order(df: DataFrame, order: list, label: str, *columns) -> DataFrame:
    """``columns`` of ``df`` written in the given total order, with ``at``, which grows along it.

    The rows are cut into ranges of the order, so rows that share a leading key may
    lie in several of them. Inside a range ``at`` goes up by one from row to row.
    """
    ranges = df.repartitionByRange(shuffle_partitions(df.sparkSession), *order).sortWithinPartitions(*order)
    return save(ranges.select(*columns, F.monotonically_increasing_id().alias("at")), label)


def range_starts(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys, range, start, total``: ``at - start`` numbers the rows of each key from 0.

    ``rows`` comes from :func:`in_order`, ordered by ``keys`` first. There is one row for each key and range it lies in.
    """
    spans = rows.groupBy(*keys, range_of("at").alias("range")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return spans.select(*keys, "range", (F.col("first") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("start"),
                        F.sum("n").over(Window.partitionBy(*keys)).alias("total"))


def range_of(at: str) -> Column:
    """The range a row lies in, by its ``at`` of :func:`in_order`."""
    return F.shiftright(at, 33)
