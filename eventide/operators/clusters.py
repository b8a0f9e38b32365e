"""k-means passes over vectors: nearest centres and new means, in Arrow batches.

Every task compares its points with the ``k`` centres by matrix arithmetic and
returns one sum per centre, so a pass shuffles ``k`` rows per task at most.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, functions as F


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of each point's nearest centre by squared distance; ties go to the lowest index."""
    least, index = np.full(len(points), np.inf), np.zeros(len(points), np.int32)
    for i, centre in enumerate(centres):
        away = points - centre
        distance = np.einsum("ij,ij->i", away, away)
        closer = distance < least
        least[closer], index[closer] = distance[closer], i
    return index


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = pc.min_max(pc.list_value_length(vectors)).as_py()
    if len(vectors) and (lengths["min"], lengths["max"]) != (width, width):
        raise ValueError(f"vectors must all have {width} components")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def with_nearest(points: DataFrame, vec: str, centres: np.ndarray, name: str) -> DataFrame:
    """The other columns of ``points`` with the index of the nearest centre as ``name``."""
    kept = [c for c in points.columns if c != vec]
    width = centres.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = nearest(_matrix(batch.column(batch.num_columns - 1), width), centres)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(index, pa.int32())], [*kept, name])

    schema = ", ".join([*(f"`{c}` {t}" for c, t in points.select(*kept).dtypes), f"`{name}` int"])
    return points.select(*kept, vec).mapInArrow(assign, schema)


def new_means(points: DataFrame, vec: str, centres: np.ndarray) -> DataFrame:
    """``centre, n_points, vector`` after one pass; a centre without points keeps its place."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(len(centres), np.int64), np.zeros_like(centres)
        for batch in batches:
            own = _matrix(batch.column(0), centres.shape[1])
            index = nearest(own, centres)
            n += np.bincount(index, minlength=len(centres))
            for i in np.unique(index):
                total[i] += own[index == i].sum(0)
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(n[found]),
                                          pa.array(list(total[found]), pa.list_(pa.float64()))], ["centre", "n", "total"])

    sums = points.select(vec).mapInArrow(add_up, "centre int, n bigint, total array<double>").groupBy("centre").agg(
        F.sum("n").alias("n"), vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("total"))
    old = points.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)], "centre int, old array<double>")
    mean = F.transform("total", lambda x: x / F.col("n"))
    return old.join(sums, "centre", "left").select(
        "centre", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_points"), F.coalesce(mean, "old").alias("vector"))


def settled_centres(points: DataFrame, vec: str, start: Sequence[Sequence[float]], tol: float) -> np.ndarray:
    """Repeat :func:`new_means` until the summed squared movement of the centres is within ``tol``."""
    centres = np.array(start, np.float64)
    while True:
        moved = np.array([r.vector for r in sorted(new_means(points, vec, centres).collect())])
        distance = float(((moved - centres) ** 2).sum())
        if not np.isfinite(distance):
            raise ValueError("centres are too far apart to compare")
        centres = moved
        if distance <= tol:
            return centres
