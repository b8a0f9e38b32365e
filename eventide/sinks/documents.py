"""Documents handed one by one to a store outside Spark."""

from __future__ import annotations

import json
import uuid
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from eventide.operators.posts import first_version
from eventide.streaming.runner import path_exists

#: What a document carries beside its own fields: the record it was made from.
SOURCE = "timestamp string, partition int, offset bigint"


class DocumentWriter(Protocol):
    """Creates documents in a store, on the executors.

    ``open`` is called once for each partition and micro-batch, ``process`` for each
    document and ``close`` at the end, with the error if there was one. After a crash a
    batch is handed over again, so ``process`` must refuse an id that exists.
    """

    def open(self, partition_id: int, epoch_id: int) -> bool: ...

    def process(self, document: Row) -> None: ...

    def close(self, error: Exception | None) -> None: ...

    def documents(self, spark: SparkSession) -> DataFrame:
        """The created documents."""

    def refused(self, spark: SparkSession) -> int:
        """How many documents were refused because their id existed."""


class FolderIndex:
    """An index in a shared folder: JSON lines, one file for each partition and micro-batch.

    Documents with ``doc_id`` are created once. The first record of an id counts, by its
    time, partition and offset. That is settled when the index is read, so it depends
    neither on the order of writing nor on batches that were written twice.
    """

    def __init__(self, path: str, schema: str) -> None:
        self.path, self.schema = path, schema

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow import fs
        self.files, folder = fs.FileSystem.from_uri(self.path)
        self.files.create_dir(folder)
        self.target = f"{folder}/{epoch_id}-{partition_id}.json"
        self.draft = f"{folder}/{epoch_id}-{partition_id}.{uuid.uuid4().hex}.draft"
        self.out = self.files.open_output_stream(self.draft)
        return True

    def process(self, document: Row) -> None:
        self.out.write(json.dumps(document.asDict()).encode() + b"\n")

    def close(self, error: Exception | None) -> None:
        self.out.close()
        if error is None:
            self.files.move(self.draft, self.target)

    def _written(self, spark: SparkSession) -> DataFrame:
        schema = f"{self.schema}, {SOURCE}"
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("pathGlobFilter", "*.json").json(self.path).dropDuplicates(["partition", "offset"])

    def documents(self, spark: SparkSession) -> DataFrame:
        return first_version(self._written(spark), "doc_id").drop("timestamp", "partition", "offset")

    def refused(self, spark: SparkSession) -> int:
        written = self._written(spark)
        return written.agg(F.count("*") - F.count_distinct("doc_id")).first()[0]
