"""Basic row operations: projections, renames, filters, ordered slices, set operations, buckets, vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, functions as F


def project(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """Select columns and computed values (``/`` is floating division)."""
    return df.select(*exprs)


def rename_derive(df: DataFrame, renames: Mapping[str, str], derived: Mapping[str, Column]) -> DataFrame:
    """Rename columns, then add derived ones."""
    return df.withColumnsRenamed(dict(renames)).withColumns(dict(derived))


def filter_all(df: DataFrame, *preds: Column) -> DataFrame:
    """Rows passing every predicate (chained filters merge into one pushed-down condition)."""
    for p in preds:
        df = df.where(p)
    return df


def head_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """First ``n`` rows in an explicit order (a distributed top-n)."""
    return df.orderBy(*order).limit(n)


def tail_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """Last ``n`` rows in an explicit order: top-n of the reversed order, then sorted forward."""
    reverse = [_reverse(c) for c in order]
    return df.orderBy(*reverse).limit(n).orderBy(*order)


def _reverse(c: Column) -> Column:
    text = str(c)
    if " DESC" in text:
        raise ValueError("give ascending order columns to tail_rows")
    return c.desc()


def observed_totals(df: DataFrame, name: str, **aggs: Column) -> tuple[DataFrame, Observation]:
    """Attach side totals that are gathered while the DataFrame's own job runs.

    Read ``observation.get`` after an action on the returned DataFrame.
    """
    obs = Observation(name)
    return df.observe(obs, *[a.alias(k) for k, a in aggs.items()]), obs


def random_bucket(seed: int, n: int, id_cols: Sequence[str]) -> Column:
    """A reproducible number in 0..n from a seeded hash of the row's identity, rounded half to even,
    so both ends carry half weight."""
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols]), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return F.rint(u * n)


def parse_vector(c: Column) -> Column:
    """Whitespace-separated numbers to ``array<double>``; a piece that is not a number becomes null."""
    pieces = F.filter(F.split(F.trim(c), r"\s+"), lambda p: p != "")
    return F.transform(pieces, lambda p: p.try_cast("double"))
