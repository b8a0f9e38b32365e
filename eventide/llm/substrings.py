"""Remove passages that an earlier document already holds: seed and extend.

Seeds are winnowed word hashes: among the hashes that start in any window of the
length threshold the smallest is chosen, so equal windows choose equal seeds. All
documents that hold a seed meet on it. There the match is extended both ways, one
window at a time, for all of them at once: a window counts as repeated if the
same words, to the left and right of the seed, also stand in a document with a
smaller id. Neighbouring repeated windows make up the maximal repeats.

Copies inside one block of documents are settled before anything is sent, so a
passage that a third of all documents share travels once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import column_type, split_words
from eventide.session import ship_code
from eventide.sources.tables import read_table

MIN_WORDS = 50
SEED_WORDS = 20
#: Words handled at a time.
BLOCK_WORDS = 1_000_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _run_hashes(words: np.ndarray, size: int, steps: np.ndarray, back: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(words * steps[:len(words)], dtype=np.uint64)])
    mixed = (total[size:] - total[:-size]) * back[:len(words) - size + 1]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """The least or greatest of each ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values, width = pick(values[:-width], values[width:]), 2 * width
    rest = size - width
    return pick(values[:-rest], values[rest:]) if rest else values


def _seeds(batches: Iterator[pa.RecordBatch], size: int, seed: int) -> Iterator[pa.RecordBatch]:
    powers = {}
    for name, base in (("steps", BASE), ("back", INVERSE)):
        factors = np.full(BLOCK_WORDS, base, np.uint64)
        factors[0] = 1
        powers[name] = np.multiply.accumulate(factors)
    for batch in batches:
        starts, words = split_words(batch.column("text"))
        ids = batch.column("id").fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_WORDS, "right")) - 1)
            last = min(last, len(ids))
            own = starts[first:last + 1] - starts[first]
            if own[-1] > len(powers["steps"]):
                for name, base in (("steps", BASE), ("back", INVERSE)):
                    factors = np.full(own[-1], base, np.uint64)
                    factors[0] = 1
                    powers[name] = np.multiply.accumulate(factors)
            if own[-1] >= size:
                yield from _block(words.slice(starts[first], own[-1]), own, ids[first:last], keys[first:last],
                                  size, seed, powers)
            first = last


def _block(words, starts, ids, keys, size, seed, powers) -> Iterator[pa.RecordBatch]:
    coded = words.dictionary_encode()
    names = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))[np.asarray(coded.indices)]
    row = np.repeat(np.arange(len(ids)), np.diff(starts))
    inside = row[:len(row) - size + 1] == row[size - 1:]
    windows = _run_hashes(hashes, size, **powers)
    grams = _run_hashes(hashes, seed, **powers) | np.uint64(1)
    span = size - seed + 1
    least = _sliding(grams, span, np.minimum)
    at = np.flatnonzero(inside)
    if not len(at):
        return
    # Within the block, a window of an earlier document settles it for the later ones.
    order = np.lexsort((ids[row[at]], windows[at]))
    key, who = windows[at][order], ids[row[at]][order]
    lead = np.concatenate([[True], key[1:] != key[:-1]])
    firsts = who[np.flatnonzero(lead)][np.cumsum(lead) - 1]
    repeated = np.zeros(len(at), bool)
    repeated[order] = who > firsts
    yield from _runs(at[repeated], row, starts, ids, keys)
    at = at[~repeated]
    if not len(at):
        return
    # Neighbouring windows with the same seed travel together.
    cut = np.concatenate([[True], (np.diff(at) != 1) | (least[at][1:] != least[at][:-1]) | (np.diff(row[at]) != 0)])
    begin = np.flatnonzero(cut)
    short = np.ascontiguousarray(windows[at].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])
    ends = np.concatenate([begin, [len(at)]]) * 6
    r = row[at[begin]]
    body = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends.astype("<i4")), pa.py_buffer(short)])
    yield pa.RecordBatch.from_arrays(
        [pa.array(least[at[begin]].view(np.int64)), pa.array(ids[r]), pa.array(keys[r]),
         pa.array((at[begin] - starts[r]).astype(np.int32)), pa.array(np.zeros(len(begin), np.int32)), body], NAMES)


NAMES = ["seed", "id", "key", "start", "n", "windows"]
SCHEMA = "seed long, id long, key long, start int, n int, windows binary"


def _runs(at, row, starts, ids, keys) -> Iterator[pa.RecordBatch]:
    """Windows known to be repeated, as runs of neighbours."""
    if len(at):
        cut = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(row[at]) != 0)])
        begin = np.flatnonzero(cut)
        n = np.diff(np.concatenate([begin, [len(at)]]))
        r = row[at[begin]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[r]), pa.array(ids[r]), pa.array(keys[r]), pa.array((at[begin] - starts[r]).astype(np.int32)),
             pa.array(n.astype(np.int32)), pa.nulls(len(begin), pa.binary())], NAMES)


def _joined(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of binary values, and their bytes one after the other, from all chunks."""
    sizes, parts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint8)]
    for body in column.chunks:
        if len(body):
            ends = np.frombuffer(body.buffers()[1], "<i4")[body.offset:body.offset + len(body) + 1]
            sizes.append(np.diff(ends))
            parts.append(np.frombuffer(body.buffers()[2], np.uint8)[ends[0]:ends[-1]])
    return np.concatenate(sizes), np.concatenate(parts)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = []
    for batch in batches:
        known = np.asarray(batch.column("n")) > 0
        if known.any():
            yield batch.filter(pa.array(known)).select(["id", "key", "start", "n"])
        held.append(batch.filter(pa.array(~known)))
    table = pa.Table.from_batches(held) if held else None
    if not table or not len(table):
        return
    sizes, raw = _joined(table["windows"])
    sizes, raw = sizes // 6, raw.reshape(-1, 6)
    windows = np.zeros((len(raw), 8), np.uint8)
    windows[:, :6] = raw
    seeds, ids, keys, begin = (table[c].to_numpy() for c in ("seed", "id", "key", "start"))
    row = np.repeat(np.arange(len(sizes)), sizes)
    key = windows.view("<u8").reshape(-1) ^ seeds.view(np.uint64)[row] * np.uint64(BASE)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.lexsort((ids[row], key))
    lead = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    firsts = ids[row[order]][np.flatnonzero(lead)][np.cumsum(lead) - 1]
    repeated = np.zeros(len(row), bool)
    repeated[order] = ids[row[order]] > firsts
    at = np.flatnonzero(repeated)
    if len(at):
        cut = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(row[at]) != 0)]))
        n = np.diff(np.concatenate([cut, [len(at)]])).astype(np.int32)
        r = row[at[cut]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[r]), pa.array(keys[r]), pa.array((begin[r] + place[at[cut]]).astype(np.int32)), pa.array(n)],
            ["id", "key", "start", "n"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """``id, key, start, n``: runs of windows whose words also start in a document with a smaller id.

    A run covers the words ``start`` to ``start + n + min_words - 1``. ``key`` is a hash of the text,
    which keeps rows with a repeated id apart. A null id counts as larger than any other.
    """
    ship_code(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("key"),
                       F.col(text_col).alias("text"))
    seeds = rows.mapInArrow(partial(_seeds, size=min_words, seed=min(SEED_WORDS, min_words)), SCHEMA)
    return seeds.repartition("seed").mapInArrow(_extend, "id long, key long, start int, n int")


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_words: int = MIN_WORDS) -> DataFrame:
    """``id, n_words, n_removed, kept`` for every row.

    ``kept`` holds the words outside repeated passages, joined by one space. Null texts have no words.
    """
    passages = repeated_passages(docs, id_col, text_col, min_words).groupBy("id", "key").agg(
        F.collect_list(F.struct("start", "n")).alias("passages")).withColumnsRenamed({"id": "_id", "key": "_key"})
    last = F.lit(np.iinfo(np.int64).max)
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("_own"))
    joined = rows.join(passages, (F.coalesce(F.col(id_col).cast("long"), last) == F.col("_id"))
                       & (F.col("_own") == F.col("_key")), "left")
    return joined.select(id_col, "_text", F.col("passages.start").alias("s"), F.col("passages.n").alias("n")).mapInArrow(
        partial(_without, min_words=min_words, id_col=id_col),
        f"`{id_col}` {column_type(docs, id_col)}, n_words long, n_removed long, kept string")


def _without(batches: Iterator[pa.RecordBatch], min_words: int, id_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, kept = [], [], []
        for text, starts, sizes in zip(*(batch.column(i) for i in (1, 2, 3))):
            words = (text.as_py() or "").encode().split()
            totals.append(len(words))
            if starts.is_valid:
                gone = np.zeros(len(words) + 1, np.int64)
                begin = np.asarray(starts.values)
                np.add.at(gone, begin, 1)
                np.add.at(gone, begin + np.asarray(sizes.values) + min_words - 1, -1)
                stay = np.cumsum(gone)[:-1] == 0
                words = [words[i] for i in np.flatnonzero(stay)]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.binary()).cast(pa.string())],
                                         [id_col, "n_words", "n_removed", "kept"])


def passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of what is kept."""
    kept = drop_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
