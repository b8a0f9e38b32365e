"""SimHash near-duplicates through anchor points.

Two blocks of 23 fingerprint bits are each covered by the binary Golay code: every
23-bit value lies within three bits of exactly one code word. The pair of nearest
code words is a fingerprint's home anchor. A fingerprint that differs from it in
few bits lies within the covering radius plus those bits of the same anchor, so
each fingerprint is also sent to every anchor at that distance and compared with
the fingerprints at home there. No pair within the limit is missed, and each is
found once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import column_type, connected_components, save
from eventide.session import ship_code
from eventide.sources.tables import read_table

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCK_BITS = 23
#: Generator polynomial of the binary Golay code and its covering radius.
GOLAY, RADIUS = 0b110001110101, 3


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` (the 64 bits as a signed long) for every row.

    Shingles are runs of ``words`` words, lower-cased in A-Z, repeats included; a
    shorter text is one shingle. Texts without a word, and null, have fingerprint zero.
    """
    ship_code(docs.sparkSession)
    return docs.select(id_col, text_col).mapInArrow(
        partial(_fingerprints, words=words, id_col=id_col),
        f"`{id_col}` {column_type(docs, id_col)}, fingerprint long")


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int, id_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.fromiter((simhash((t.as_py() or "").encode(), words) for t in batch.column(1)), np.uint64,
                            batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], [id_col, "fingerprint"])


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(parts))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(
        starts[:len(parts) - size + 1].tolist(), ends[size - 1:].tolist())), np.uint64, len(parts) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        part = hashes[i:i + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


@cache
def _cosets(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By syndrome: the bit patterns to the code words within reach, and how far each goes beyond the radius."""
    single = []
    for bit in range(BLOCK_BITS):
        value = 1 << bit
        for high in range(bit, 10, -1):
            if value >> high & 1:
                value ^= GOLAY << high - 11
        single.append(value)
    found: list[list[tuple[int, int]]] = [[] for _ in range(2048)]
    for weight in range(RADIUS + reach + 1):
        for bits in combinations(range(BLOCK_BITS), weight):
            syndrome = pattern = 0
            for bit in bits:
                syndrome, pattern = syndrome ^ single[bit], pattern | 1 << bit
            found[syndrome].append((pattern, max(0, weight - RADIUS)))
    width = max(map(len, found))
    padded = np.array([x + [(0, 99)] * (width - len(x)) for x in found], np.int64)
    table = np.zeros(1 << BLOCK_BITS, np.int16)
    for bit in range(BLOCK_BITS):
        table[1 << bit:2 << bit] = table[:1 << bit] ^ single[bit]
    return table, padded[:, :, 0], padded[:, :, 1]


def _anchors(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """``anchor, mark`` for every anchor whose home fingerprints may be within ``reach`` bits."""
    table, patterns, beyond = _cosets(reach)
    low = (1 << BLOCK_BITS) - 1
    for batch in batches:
        marks = np.asarray(batch.column(0))
        for i in range(0, len(marks), 2000):
            part = marks[i:i + 2000]
            a, b = part & low, part >> BLOCK_BITS & low
            sa, sb = table[a], table[b]
            row, x, y = np.nonzero(beyond[sa][:, :, None] + beyond[sb][:, None, :] <= reach)
            anchor = (a[row] ^ patterns[sa[row], x]) << BLOCK_BITS | b[row] ^ patterns[sb[row], y]
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[row])], ["anchor", "mark"])


def close_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    ``marks`` has one column of distinct longs. A fingerprint has a fixed number of
    neighbours within the limit, so the result grows with the fingerprints only.
    """
    schema = "anchor long, mark long"
    home = marks.mapInArrow(partial(_anchors, reach=0), schema).withColumnRenamed("mark", "a")
    near = marks.mapInArrow(partial(_anchors, reach=max_bits), schema).withColumnRenamed("mark", "b")
    return near.join(home, "anchor").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``id, fingerprint, component_id`` for every row.

    Documents link if their fingerprints differ in ``max_bits`` bits or fewer;
    ``component_id`` is the smallest id a document reaches over links, its own
    included. Null ids take part but are never the smallest; a group of nothing else
    has a null component. Repeated rows each get a row.
    """
    marked = save(fingerprints(docs, id_col, text_col, words), "fingerprints")
    firsts = save(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "marks")
    linked = connected_components(close_fingerprints(firsts.select("fingerprint"), max_bits), "a", "b")
    members = firsts.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    found = members.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(found, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose id is the smallest of their group, all columns as they were.

    Rows that share an id are one document and stay or go together.
    """
    kept = near_duplicates(docs, id_col, text_col).where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(
        F.col(id_col).alias("_eventide_kept")).distinct()
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("_eventide_kept")), "left_semi")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
