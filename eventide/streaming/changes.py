"""Tables kept as changes: a micro-batch writes only the rows it changed.

A table is a folder of pieces. Piece ``<end>-<size>`` holds the latest version of every
row that changed in the ``size`` batches before batch ``end``. Every tenth batch merges
the pieces of the last ten batches into one, every hundredth those of the last hundred,
and so on. So a row is written again a few times only, whatever the table's size, and a
reader meets at most nine pieces of each size. Where columns are added up, a piece holds
their sums over its batches instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.streaming.runner import for_each_batch

#: Pieces of one size that are merged into one of the next.
FAN = 10


def pieces(batches: int) -> list[tuple[int, int]]:
    """End and size of the pieces that hold the first ``batches`` batches."""
    found, end = [], 0
    while end < batches:
        size = 1
        while end % (size * FAN) == 0 and end + size * FAN <= batches:
            size *= FAN
        end += size
        found.append((end, size))
    return found


def latest_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the last by ``order``. Partial results combine before the shuffle."""
    rest = [c for c in rows.columns if c not in keys]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("__last"))
    return last.select(*keys, "__last.*").select(*rows.columns)


@dataclass(frozen=True)
class ChangeTable:
    """One row per ``keys``: the one that is last by ``order``, by default the one written last.

    With ``added``, which names all other columns, it is the sum of the rows written instead.
    """

    path: str
    keys: Sequence[str]
    order: Sequence[str] = ("batch",)
    added: Sequence[str] = ()

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Add the rows that a batch changed, one for each key; a retried batch replaces its own piece.

        Batches are numbered from 0 without gaps, as ``foreachBatch`` numbers them.
        """
        end, size = pieces(batch_id + 1)[-1]
        rows = changed.withColumn("batch", F.lit(batch_id).cast("bigint"))
        merged = [p for p in pieces(batch_id) if p[0] > end - size]
        if merged:
            rows = self._merged(rows.unionByName(self._read(changed.sparkSession, merged)))
        rows.write.mode("overwrite").parquet(f"{self.path}/{end}-{size}")

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame | None:
        """The rows as they stand after the last batch, or before batch ``below``; None before the first."""
        batches = self.batches(spark) if below is None else below
        if not batches:
            return None
        held = pieces(batches)
        rows = self._read(spark, held)
        return (rows if len(held) == 1 else self._merged(rows)).drop("batch")

    def _read(self, spark: SparkSession, held: list[tuple[int, int]]) -> DataFrame:
        return spark.read.parquet(*(f"{self.path}/{end}-{size}" for end, size in held))

    def _merged(self, rows: DataFrame) -> DataFrame:
        if not self.added:
            return latest_rows(rows, self.keys, self.order)
        sums = rows.groupBy(*self.keys).agg(F.max("batch").alias("batch"), *(F.sum(c).alias(c) for c in self.added))
        return sums.select(*rows.columns)

    def batches(self, spark: SparkSession) -> int:
        """How many batches have been written whole."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path(self.path)):
            return 0
        names = [found.getPath().getName() for found in fs.listStatus(path(self.path))]
        return max((int(n.split("-")[0]) for n in names if fs.exists(path(f"{self.path}/{n}/_SUCCESS"))), default=0)


def running_table(result: DataFrame, keys: Sequence[str], path: str, checkpoint: str) -> DataFrame:
    """Keep the result of a streaming aggregate as a table, writing the rows each batch changed, and read it.

    ``result`` must not filter on an aggregate: a row that no longer passes would stay in the table.
    """
    table = ChangeTable(path, keys)
    for_each_batch(result, table.write, checkpoint, mode="update")
    found = table.read(result.sparkSession)
    return result.sparkSession.createDataFrame([], result.schema) if found is None else found.select(*result.columns)


def added_table(rows: DataFrame, count: Callable[[DataFrame], DataFrame], keys: Sequence[str], path: str,
                checkpoint: str) -> DataFrame:
    """Keep what ``count`` makes of a stream's rows, added up over all batches, as a table, and read it.

    Each batch is counted on its own and its counts are added to the table's, so no task holds the
    counts of earlier batches in memory, however many keys there are. All columns but ``keys`` are sums.
    """
    result = count(rows)
    table = ChangeTable(path, keys, added=[c for c in result.columns if c not in keys])
    for_each_batch(rows, lambda batch, batch_id: table.write(count(batch), batch_id), checkpoint)
    found = table.read(rows.sparkSession)
    return rows.sparkSession.createDataFrame([], result.schema) if found is None else found.select(*result.columns)
