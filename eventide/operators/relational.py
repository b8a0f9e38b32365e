"""Relational building blocks: counts, top-k, histograms, statistics, samples, co-grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row result (a global aggregate) to every row.

    The row is read as a scalar subquery: it is computed once, before the main
    plan runs, and its values enter the plan like literals, so no join (and no
    pairing of rows) takes place. ``one_row`` must produce exactly one row.
    """
    cols = one_row.columns
    value = one_row.select(F.struct(*[F.col(f"`{c}`") for c in cols]).alias("__row")).scalar()
    return df.select("*", *[value[c].alias(c) for c in cols])


def group_count(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per key (partial counts before the shuffle, final counts after)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_ranked(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in a total order, numbered 1..k in ``rank``.

    ``orderBy(...).limit(k)`` runs as a distributed top-k (each task keeps k rows),
    so no full sort happens; the numbering then touches at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, extremes and population variance / deviation of non-null values."""
    v = F.col(col)
    return df.agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.min(v).alias("min"),
                  F.max(v).alias("max"), F.var_pop(v).alias("var_pop"),
                  F.stddev_pop(v).alias("stddev_pop"))


def histogram_even(df: DataFrame, col: str, n: int) -> DataFrame:
    """``n`` equal-width buckets from the minimum to the maximum, empty ones kept.

    Bucket i holds lo_i <= v < hi_i and the last one also the maximum; when every
    value is equal, bucket 0 holds them all. Only the bucket list (n rows) is
    built on the driver side of the plan; the counting is one aggregate.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    buckets = (bounds.select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("bucket"))
               .where(F.col("lo").isNotNull())
               .select("bucket",
                       (F.col("lo") + F.col("bucket") * (F.col("hi") - F.col("lo")) / n).alias("lower"),
                       (F.col("lo") + (F.col("bucket") + 1) * (F.col("hi") - F.col("lo")) / n).alias("upper")))
    width = (F.col("hi") - F.col("lo")) / n
    near = F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(n - 1))
    edge = lambda i: F.col("lo") + i * (F.col("hi") - F.col("lo")) / n
    # Division may land next to an edge; the edges returned decide.
    near = F.when((near < n - 1) & (F.col("v") >= edge(near + 1)), near + 1).when(F.col("v") < edge(near), near - 1).otherwise(near)
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(near).cast("int")
    counts = (attach_row(vals, bounds).select(idx.alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n")))
    return (buckets.join(counts, "bucket", "left")
            .select(F.col("bucket").cast("int"), "lower", "upper", F.coalesce("n", F.lit(0)).alias("n")))


def histogram_edges(df: DataFrame, col: str, edges: Sequence) -> DataFrame:
    """Buckets bounded by ascending edges; the last bucket is closed; outside values drop.

    Edges are numbers (compared as doubles) or strings (compared as text).
    """
    if len(edges) < 2 or list(edges) != sorted(edges):
        raise ValueError("edges must be ascending, at least two")
    text = all(isinstance(e, str) for e in edges)
    bounds = list(edges) if text else [float(e) for e in edges]
    v = F.col(col) if text else F.col(col).cast("double")
    expr = F.lit(None).cast("int")
    last = len(bounds) - 2
    for i in range(last, -1, -1):
        lo, hi = F.lit(bounds[i]), F.lit(bounds[i + 1])
        inside = (v >= lo) & ((v < hi) | (v == hi) if i == last else (v < hi))
        expr = F.when(inside, F.lit(i)).otherwise(expr)
    counts = df.select(expr.alias("bucket")).where(F.col("bucket").isNotNull()).groupBy("bucket").count()
    kind = "string" if text else "double"
    buckets = df.sparkSession.createDataFrame([(i, bounds[i], bounds[i + 1]) for i in range(len(bounds) - 1)],
                                              f"bucket int, lower {kind}, upper {kind}")
    return (buckets.join(counts, "bucket", "left")
            .select("bucket", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).alias("n")))


def change_from_previous(df: DataFrame, key: str, order: str, value: str, name: str) -> DataFrame:
    """``value`` minus the same key's previous row's value (null for the first row).

    Meant for aggregated series (one row per key and bucket), so each window
    partition holds one key's buckets, not its raw rows.
    """
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn(name, F.col(value) - F.lag(value).over(w))


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                  left_name: str, right_name: str) -> DataFrame:
    """Both sides' values per key, sorted; a key on one side only gets an empty list.

    Each side is grouped on its own first (one row per key), so the join moves
    one row per key and side rather than the raw rows.
    """
    l = left.groupBy(key).agg(F.sort_array(F.collect_list(left_value)).alias(left_name))
    r = right.groupBy(key).agg(F.sort_array(F.collect_list(right_value)).alias(right_name))
    j = l.join(r, key, "full")
    return j.select(key,
                    F.coalesce(left_name, F.array().cast(l.schema[left_name].dataType)).alias(left_name),
                    F.coalesce(right_name, F.array().cast(r.schema[right_name].dataType)).alias(right_name))


def arg_max(df: DataFrame, metric: str) -> DataFrame:
    """Rows at the global maximum of ``metric``, ties included (the maximum is a scalar subquery)."""
    top = df.agg(F.max(metric).alias("__max"))
    return attach_row(df, top).where(F.col(metric) == F.col("__max")).drop("__max")


def _unit_hash(seed: int, cols: Sequence[str]) -> Column:
    """A reproducible uniform number in [0, 1) from the seed and a row's identity."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_fraction(df: DataFrame, fraction: float, seed: int, id_cols: Sequence[str]) -> DataFrame:
    """Bernoulli sample: each row kept with probability ``fraction``.

    The draw hashes the seed with the row's identity columns, so the same seed and
    input give the same rows however the data is partitioned.
    """
    return df.where(_unit_hash(seed, id_cols) < F.lit(fraction))


def sample_n(df: DataFrame, n: int, seed: int, id_cols: Sequence[str]) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, reproducible for a seed.

    Rows are ordered by a seeded hash of their identity (ties by identity) and the
    first ``n`` kept: a distributed top-n, every row equally possible.
    """
    order = [F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])] + [F.col(c) for c in id_cols]
    return df.orderBy(*order).limit(n)


def field_stats(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values, and extremes as text.

    One pass computes every column's aggregates; the wide row is then unpivoted
    into one row per field. Doubles print as their shortest round-trip decimal,
    timestamps as yyyy-MM-dd HH:mm:ss.SSSSSS (UTC).
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs += [F.count_if(c.isNull()).alias(f"{f.name}__null"),
                 F.count_distinct(c).alias(f"{f.name}__distinct"),
                 _as_text(F.min(c), f.dataType.simpleString()).alias(f"{f.name}__min"),
                 _as_text(F.max(c), f.dataType.simpleString()).alias(f"{f.name}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("field"), F.col("__rows").alias("n_rows"),
                     F.col(f"{f.name}__null").alias("n_null"),
                     F.col(f"{f.name}__distinct").alias("n_distinct"),
                     F.col(f"{f.name}__min").alias("min_value"),
                     F.col(f"{f.name}__max").alias("max_value")) for f in df.schema.fields]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _as_text(c: Column, type_name: str) -> Column:
    if type_name.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")
