"""Lateness decided row by row on a stream, so the result doesn't depend on how it is cut into batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, functions as F

from eventide.operators.lateness import mark_late
from eventide.streaming.runner import for_each_batch


def land_arrivals(stream: DataFrame, out: str, event_ts: str, arrival: Sequence[str], delay: str, by: Sequence[str],
                  then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Write each batch's rows with their ``late`` flag under ``rows``, and what was seen so far under ``seen``.

    ``seen`` has one row for each value of ``by`` (at least one column): the largest event time
    and the number of late rows up to that batch, which the next batch starts from. Batches must
    hold rows in arrival order. ``then`` gets the batch's kept rows and its id. A retried batch
    rewrites its own folders.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.read.parquet(f"{out}/seen/batch={batch_id - 1}") if batch_id else None
        path = f"{out}/rows/batch={batch_id}"
        mark_late(batch, event_ts, arrival, delay, by, earlier).write.mode("overwrite").parquet(path)
        landed = spark.read.parquet(path)
        seen = landed.select(*by, F.col(event_ts).alias("seen"), F.col("late").cast("bigint").alias("n_late"))
        if earlier is not None:
            seen = seen.unionByName(earlier)
        seen.groupBy(*by).agg(F.max("seen").alias("seen"), F.sum("n_late").alias("n_late")).write.mode("overwrite").parquet(
            f"{out}/seen/batch={batch_id}")
        if then:
            then(landed.where(~F.col("late")).drop("late"), batch_id)

    for_each_batch(stream, write, f"{out}/_checkpoint")
