"""Order-dependent steps over very long sequences, without one task per sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

# Rows per block of one sequence; each block is sorted within one task.
BLOCK_ROWS = 1 << 16


def next_row(df: DataFrame, group: Sequence[str], order: str, cols: Sequence[str],
             prefix: str = "next_", block: int = BLOCK_ROWS, ties: Sequence[str] = ()) -> DataFrame:
    """Add the following row's ``cols`` (and ``order``) within each group.

    A plain ``lead`` over ``partitionBy(group)`` would sort a whole group in one
    task, and one file or capture can hold a large share of all rows. Here each
    group is cut into blocks of ``block`` consecutive order values: ``lead`` runs
    inside a block, and the last row of a block takes the first row of the next
    non-empty block, found from a small table of one row per block. ``ties``
    are further numeric order columns that break ties of ``order``.
    """
    take = [order, *cols]
    blk = F.floor(F.col(order) / block).cast("bigint")
    w_in = Window.partitionBy(*group, "__blk").orderBy(order, *ties)
    with_blk = df.withColumn("__blk", blk)
    leaded = with_blk.select("*", *[F.lead(c).over(w_in).alias(f"{prefix}{c}") for c in take])
    firsts = with_blk.groupBy(*group, "__blk").agg(
        F.min_by(F.struct(*take), F.struct(order, *ties)).alias("__first"))
    w_blk = Window.partitionBy(*group).orderBy("__blk")
    following = firsts.select(*group, "__blk", F.lead("__first").over(w_blk).alias("__nf"))
    joined = leaded.join(following, [*group, "__blk"], "left")
    last = F.col(f"{prefix}{order}").isNull()
    out = joined.select(*df.columns, *[F.when(last, F.col(f"__nf.{c}")).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
                                       for c in take])
    return out


def last_before(df: DataFrame, group: Sequence[str], order: str, col: str, name: str,
                block: int = BLOCK_ROWS, ties: Sequence[str] = ()) -> DataFrame:
    """Add the last non-null ``col`` among rows strictly before each row in its group.

    Same blocking as :func:`next_row`: an exclusive running ``last`` inside each
    block of ``block`` order values, and for the first rows of a block the last
    non-null value of the earlier blocks, carried by a small per-block table.
    ``ties`` are further order columns that break ties of ``order``.
    """
    blk = F.floor(F.col(order) / block).cast("bigint")
    with_blk = df.withColumn("__blk", blk)
    w_in = Window.partitionBy(*group, "__blk").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    inner = with_blk.withColumn("__in", F.last(col, ignorenulls=True).over(w_in))
    per_blk = (with_blk.where(F.col(col).isNotNull()).groupBy(*group, "__blk")
               .agg(F.max_by(col, F.struct(order, *ties)).alias("__blast")))
    w_blk = Window.partitionBy(*group).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = with_blk.select(*group, "__blk").distinct()
    all_prev = (blocks.join(per_blk, [*group, "__blk"], "left")
                .select(*group, "__blk", F.last("__blast", ignorenulls=True).over(w_blk).alias("__prev")))
    joined = inner.join(all_prev, [*group, "__blk"], "left")
    return joined.withColumn(name, F.coalesce("__in", "__prev")).drop("__blk", "__in", "__prev")


def number_rows(df: DataFrame, group: Sequence[str], order: str, name: str, block: int = BLOCK_ROWS,
                ties: Sequence[str] = ()) -> DataFrame:
    """Add each row's place in its group, counted from 1.

    Rows are numbered inside blocks of ``block`` order values and moved on by the
    rows of the earlier blocks, which a small per-block table adds up.
    """
    with_blk = df.withColumn("__blk", F.floor(F.col(order) / block).cast("bigint"))
    inside = F.row_number().over(Window.partitionBy(*group, "__blk").orderBy(order, *ties))
    earlier = Window.partitionBy(*group).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = with_blk.groupBy(*group, "__blk").agg(F.count(F.lit(1)).alias("__n")).select(
        *group, "__blk", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    numbered = with_blk.withColumn("__no", inside).join(starts, [*group, "__blk"])
    return numbered.select(*df.columns, (F.col("__no") + F.col("__start")).alias(name))
