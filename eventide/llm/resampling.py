"""Draw the documents that look most like a target text, by importance resampling.

Texts are bags of word runs hashed into buckets. A bucket's gain says how much more
often the target has it than the documents, and a document's weight is the sum of its
gains. With Gumbel noise added, the highest scores are a sample drawn by weight.

The cutoff among the scores is found by medians: every partition names the median of
the keys it still holds, and their median, weighted by how many keys each stands for,
has at least a quarter of all keys on either side. Counting decides which side can go.
Only medians and counts reach Spark's driver, and only the winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import column_type, in_order, range_of, range_starts, save, split_words
from eventide.session import ship_code
from eventide.sources.tables import read_table

BUCKETS = 10_000
#: Words of the longest run.
RUN = 3
#: Documents with fewer words are weighted but never drawn.
MIN_WORDS = 20
#: Keys among which the cutoff is picked directly.
FEW = 4096
#: ASCII bytes that are no letter or digit become spaces, capital letters small ones.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of text split at a time, unless one text is longer, and words hashed at a time.
PIECE = 1 << 20
CHUNK = 1 << 17
#: Words longer than this are hashed one by one, so that the tables of shifts stay small.
LONG = 64


def _crc_steps() -> np.ndarray:
    """What appending one zero byte does to a CRC-32, for each value of its lowest byte."""
    start = zlib.crc32(b"\0")
    return np.array([zlib.crc32(bytes([b])) ^ start for b in range(256)], np.uint32)


STEPS = _crc_steps()


def _shifts(longest: int) -> np.ndarray:
    """For texts of up to ``longest`` bytes: what appending so many zero bytes does to each of a CRC's four bytes."""
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(longest):
        tables.append(STEPS[tables[-1] & 255] ^ tables[-1] >> np.uint32(8))
    return np.array(tables)


SHIFTS = _shifts(LONG + 1)


class Words:
    """The words of some texts, each distinct one hashed once."""

    def __init__(self, texts: list[bytes]) -> None:
        starts, words = split_words(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
        self.counts = np.diff(starts)
        self.row = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)
        coded = words.dictionary_encode()
        self.at, self.distinct = np.asarray(coded.indices), [b" " + w.encode() for w in coded.dictionary.to_pylist()]
        self.alone = np.array([zlib.crc32(w[1:]) for w in self.distinct], np.uint32)
        self.spaced = np.array([zlib.crc32(w) for w in self.distinct], np.uint32)
        self.sizes = np.array([len(w) for w in self.distinct], np.int64)

    def append(self, left: np.ndarray, at: np.ndarray) -> np.ndarray:
        """CRC-32 of texts with CRCs ``left``, each followed by a space and a word.

        The CRC of joined texts is that of the second, changed by that of the first moved on by the second's length.
        """
        out, sizes = self.spaced[at], np.minimum(self.sizes[at], LONG + 1)
        for i in range(4):
            out ^= SHIFTS[sizes, i, left >> np.uint32(8 * i) & np.uint32(255)]
        for i in np.flatnonzero(self.sizes[at] > LONG + 1):
            out[i] = zlib.crc32(self.distinct[at[i]], int(left[i]))
        return out

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bucket and row of every run of words, some at a time."""
        for a in range(0, len(self.at), CHUNK):
            at, row = self.at[a:a + CHUNK + RUN - 1], self.row[a:a + CHUNK + RUN - 1]
            crc = self.alone[at[:CHUNK]]
            yield crc % BUCKETS, row[:CHUNK]
            for n in range(1, RUN):
                size = min(CHUNK, len(at) - n)
                if size <= 0:
                    break
                crc = self.append(crc[:size], at[n:n + size])
                whole = row[n:n + size] == row[:size]
                yield crc[whole] % BUCKETS, row[:size][whole]


def _words(texts: pa.Array) -> Iterator[Words]:
    """The words of all texts in order, null counting as empty."""
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or "").encode().translate(PLAIN))
        size += len(held[-1])
        if size > PIECE:
            yield Words(held)
            held, size = [], 0
    if held:
        yield Words(held)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of a table's only column fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for words in _words(batch.column(0)):
                for bucket, _ in words.runs():
                    total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([used, total[used]], ["bucket", "n"])
    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found:
        counts[bucket] = n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a run in each bucket adds to a weight: 1000 times the log of how much more frequent it is in the target."""
    s, t = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((int(b) + 1) * s / ((int(a) + 1) * t))) for a, b in zip(documents, target)], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, n_features, weight`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for words in _words(batch["text"]):
                total = np.zeros(len(words.counts))
                for bucket, row in words.runs():
                    total += np.bincount(row, shared.value[bucket], len(total))
                features = sum(np.maximum(words.counts - n, 0) for n in range(RUN))
                parts.append((words.counts, features, total.astype(np.int64)))
            if parts:
                yield pa.record_batch([batch["id"], *map(np.concatenate, zip(*parts))], ["id", "n_words", "n_features", "weight"])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        weights, f"id {column_type(docs, id_col)}, n_words long, n_features long, weight long")


def gumbel(id_col: str | Column, seed: int = 42) -> Column:
    """1000 times standard Gumbel noise, rounded down, drawn from the id; a null id draws as an empty one."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 4294967296.0)))


def _order() -> list[Column]:
    """Best first: high scores, then small ids (null last), then the row's own number."""
    return [F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("copy").asc()]


def _ahead(key: Row) -> Column:
    """Whether a row comes before the one with ``key`` in that order."""
    smaller = F.col("id").isNotNull() if key["id"] is None else F.coalesce(F.col("id") < key["id"], F.lit(False))
    return (F.col("score") > key["score"]) | (F.col("score") == key["score"]) & (
        smaller | F.col("id").eqNullSafe(F.lit(key["id"])) & (F.col("copy") < key["copy"]))


def _place(key: Row) -> tuple:
    return -key["score"], key["id"] is None, key["id"] or 0, key["copy"]


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The middle key of a partition and how many keys it stands for."""
    keys = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if keys is not None and len(keys):
        order = pc.sort_indices(keys, [("score", "descending"), ("id", "ascending"), ("copy", "ascending")])
        middle = keys.take(order[len(keys) // 2:len(keys) // 2 + 1])
        yield from middle.append_column("n", pa.array([len(keys)])).to_batches()


def cutoff(keys: DataFrame, wanted: int) -> Row | None:
    """The key in place ``wanted`` (from 1) among distinct keys ``score, id, copy``, or None if there are fewer."""
    left = keys
    ahead_of = behind = None
    while wanted > 0:
        left = keys.where(_ahead(ahead_of)) if ahead_of else keys
        left = left.where(~_ahead(behind) & (F.col("copy") != behind["copy"])) if behind else left
        medians = sorted(left.mapInArrow(_medians, f"score long, id {column_type(keys, 'id')}, copy long, n long").collect(), key=_place)
        total = sum(m["n"] for m in medians)
        if total <= FEW:
            rest = sorted(left.collect(), key=_place)
            return rest[wanted - 1] if wanted <= len(rest) else None
        passed = np.cumsum([m["n"] for m in medians])
        middle = medians[int(np.searchsorted(passed, total / 2))]
        ahead = left.where(_ahead(middle)).count()
        if ahead == wanted - 1:
            return middle
        if ahead >= wanted:
            ahead_of = middle
        else:
            behind, wanted = middle, wanted - ahead - 1
    return None


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = MIN_WORDS, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``id_col, n_features, weight, score, rank`` of every row of ``docs``.

    ``target`` has the wanted kind of text in ``text_col``. Of the rows with ``min_words``
    words, ``percent`` in a hundred (rounded down) are drawn and ranked from 1; the others
    have a null rank. Null texts have no words and weigh 0. Rows with equal ids draw the
    same noise and are drawn or left one by one. An empty target makes rare words count most.
    """
    ship_code(docs.sparkSession)
    text = lambda df: df.select(F.col(text_col).cast("string"))
    gain = gains(bucket_counts(text(docs)), bucket_counts(text(target)))
    scored = save(weigh(docs, gain, id_col, text_col).withColumn("score", F.col("weight") + gumbel("id")).withColumn(
        "copy", F.monotonically_increasing_id()), "scores")
    keys = scored.where(F.col("n_words") >= min_words).select("score", "id", "copy")
    last = cutoff(keys, keys.count() * percent // 100)
    drawn = keys.where(_ahead(last) | (F.col("copy") == last["copy"])) if last else keys.where("false")
    ordered = in_order(drawn, _order(), "drawn", "copy").withColumn("range", range_of("at"))
    ranks = ordered.join(range_starts(ordered), "range").select("copy", (F.col("at") - F.col("start") + 1).alias("rank"))
    return scored.join(ranks, "copy", "left").select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents weighted by their likeness to the benchmark texts, and the five in a hundred drawn."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
