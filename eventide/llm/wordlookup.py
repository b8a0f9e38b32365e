"""Look up every distinct word of a corpus once and carry the answers back to each place.

Exploding a corpus into one row per word moves far more data than the text
holds. Here a block of documents is exploded inside its task into its distinct
words and, for each position, the number of its word. Only distinct words travel
to the partition that owns them; there each word is answered once for the whole
corpus, whatever block it came from. The answers return to their blocks and are
put in place by position. A word that makes up a third of the corpus is one entry
per block, so no word is a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import column_type, shuffle_partitions
from eventide.session import ship_code

#: Bytes of text in one block; bounds what a task holds at a time. Smaller blocks send more.
BLOCK_BYTES = 16_000_000
#: Of compression: positions make up most of what is sent.
LEVEL = 6
#: Positions put in place at a time.
STEP = 400_000


def pack(values: np.ndarray) -> bytes:
    """Compress numbers: equal bytes of neighbouring numbers stand together."""
    values = np.ascontiguousarray(values)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.ZstdCompressor(level=LEVEL).compress(planes.tobytes())


def unpack(data: bytes, dtype: str) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(raw.reshape(size, -1).T).view(dtype).reshape(-1)


class Answers:
    """What the owner of a word says about it. Subclasses travel to the tasks."""

    #: True if the number of times a word occurs in counted rows is needed before answering.
    totals = False

    def start(self) -> None:
        """Called once per partition of words."""

    def answer(self, word: bytes) -> bytes:
        raise NotImplementedError


def look_up(rows: DataFrame, id_col: str, text_col: str, split: Callable, answers: Answers,
            place: Callable, schema: str, counted_col: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Answer all words of ``rows``, in blocks of up to ``block_bytes`` of text or one longer text.

    ``split(texts)`` gives each row's start and all words of a batch.
    ``place(ids, starts, codes, values, value_starts, value_sizes, totals, fresh)``
    turns one block into a record batch of ``schema``: ``codes`` names the word at
    each position, ``values`` holds the answers' bytes, ``totals`` how often a word
    occurs in counted rows of the corpus, and ``fresh`` the number of counted words
    that no other block reports, so their sum is the size of the vocabulary.
    """
    spark = rows.sparkSession
    ship_code(spark)
    buckets = shuffle_partitions(spark)
    packed = rows.select(id_col, text_col, *([counted_col] if counted_col else [])).mapInArrow(
        partial(_pack_blocks, split=split, buckets=buckets, block_bytes=block_bytes),
        f"block long, bucket int, ids array<{column_type(rows, id_col)}>, sizes binary, body binary, extra binary")
    owner = F.when(F.col("bucket") < 0, F.pmod(F.xxhash64("block"), F.lit(buckets)).cast("int")).otherwise(
        F.col("bucket"))
    answered = packed.repartition(buckets, owner).mapInArrow(partial(_answer, answers=answers), packed.schema)
    return answered.groupBy("block").applyInArrow(lambda table: _place(table, place), schema)


def _pack_blocks(batches: Iterator[pa.RecordBatch], split: Callable, buckets: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        bytes_before = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0), dtype=np.int64)])
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bytes_before, bytes_before[first] + block_bytes, "right")) - 1
            part = batch.slice(first, max(last, first + 1) - first)
            starts, words = split(part.column(1))
            counted = part.column(2).to_numpy(zero_copy_only=False) if part.num_columns > 2 else None
            yield from _pack_block(block, part.column(0), starts, words, counted, buckets, batch.schema.field(0).type)
            block, first = block + 1, first + part.num_rows


def _pack_block(block, ids, starts, words, counted, buckets, id_type) -> Iterator[pa.RecordBatch]:
    coded = words.dictionary_encode()
    codes, distinct = np.asarray(coded.indices), coded.dictionary
    # Frequent words get small numbers; equally frequent ones stand in alphabetical order, which compresses well.
    order = pc.sort_indices(distinct).to_numpy()
    order = order[np.argsort(-np.bincount(codes, minlength=len(distinct))[order], kind="stable")]
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    codes = rank[codes]
    bucket = _owners(distinct.take(pa.array(order)), buckets)
    seen = np.zeros(len(order), np.int64)
    if counted is not None and len(codes):
        seen = np.bincount(codes, np.repeat(counted, np.diff(starts)), len(order)).astype(np.int64)
    by = np.argsort(bucket, kind="stable")
    offsets, data = _buffers(distinct.take(pa.array(order[by])))
    cuts = np.searchsorted(bucket[by], np.arange(buckets + 1))
    out = [(block, -1, ids.to_pylist(), pack(np.diff(starts)), pack(codes), pack(bucket))]
    for b in np.flatnonzero(np.diff(cuts)):
        first, last = cuts[b], cuts[b + 1]
        out.append((block, int(b), None, pack(np.diff(offsets[first:last + 1]).astype(np.int32)),
                    zstandard.ZstdCompressor(level=LEVEL).compress(data[offsets[first]:offsets[last]].tobytes()),
                    pack(seen[by[first:last]])))
    yield _batch(out, id_type)


def _buffers(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(words.buffers()[1], "<i4")[words.offset:words.offset + len(words) + 1].astype(np.int64)
    return offsets, np.frombuffer(words.buffers()[2] or b"", np.uint8)


def _owners(words: pa.StringArray, buckets: int) -> np.ndarray:
    """The partition that owns each word: a hash of its bytes and their places."""
    if not len(words):
        return np.zeros(0, np.int32)
    offsets, data = _buffers(words)
    place = np.arange(offsets[0], offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    mixed = (data[offsets[0]:offsets[-1]].astype(np.uint64) + 7) * (place.astype(np.uint64) * 2654435761 + 40503)
    mixed = np.add.reduceat(mixed ^ (mixed >> np.uint64(15)), offsets[:-1] - offsets[0])
    return ((mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(buckets)).astype(np.int32)


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.list_(id_type), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["block", "bucket", "ids", "sizes", "body", "extra"])


def _answer(batches: Iterator[pa.RecordBatch], answers: Answers) -> Iterator[pa.RecordBatch]:
    held, id_type = [], None
    for batch in batches:
        id_type = batch.schema.field("ids").type.value_type
        own = np.asarray(batch.column("bucket")) >= 0
        if not own.all():
            yield batch.filter(pa.array(~own))
        held += [tuple(r.values()) for r in batch.filter(pa.array(own)).to_pylist()]
    answers.start()
    totals: dict[bytes, int] = {}
    if answers.totals:
        for row in held:
            for word, n in zip(_names(row), unpack(row[5], "i8").tolist()):
                totals[word] = totals.get(word, 0) + n
    known: dict[bytes, bytes] = {}
    new = set(w for w, n in totals.items() if n)
    for row in held:
        names, values = _names(row), []
        for word in names:
            value = known.get(word)
            if value is None:
                value = known[word] = answers.answer(word)
            values.append(value)
        fresh = new.intersection(names)
        new -= fresh
        counts = np.array([totals.get(w, 0) for w in names] + [len(fresh)], np.int64)
        yield _batch([(row[0], row[1], None, pack(np.fromiter(map(len, values), np.int32, len(values))),
                       zstandard.ZstdCompressor(level=LEVEL).compress(b"".join(values)), pack(counts))], id_type)


def _names(row: tuple) -> list[bytes]:
    data = zstandard.ZstdDecompressor().decompress(row[4])
    ends = np.cumsum(unpack(row[3], "i4")).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def _place(table: pa.Table, place: Callable) -> pa.Table:
    rows = sorted((tuple(r.values()) for r in table.to_pylist()), key=lambda r: r[1])
    _, _, ids, counts, codes, bucket = rows[0]
    bucket = unpack(bucket, "i4")
    starts, sizes, totals = (np.zeros(len(bucket), np.int64) for _ in range(3))
    values, at, fresh = [], 0, 0
    by = np.argsort(bucket, kind="stable")
    for row in rows[1:]:
        lo, hi = np.searchsorted(bucket[by], [row[1], row[1] + 1])
        own, size, extra = by[lo:hi], unpack(row[3], "i4").astype(np.int64), unpack(row[5], "i8")
        sizes[own], starts[own], totals[own] = size, at + np.cumsum(size) - size, extra[:-1]
        fresh += int(extra[-1])
        values.append(zstandard.ZstdDecompressor().decompress(row[4]))
        at += len(values[-1])
    doc_starts = np.concatenate([[0], np.cumsum(unpack(counts, "i8"))])
    ids = pa.array(ids, table.schema.field("ids").type.value_type)
    return place(ids, doc_starts, unpack(codes, "i4"), b"".join(values), starts, sizes, totals, fresh)
