"""Byte-level BPE: texts to token ids and back.

Texts are cut into words, every distinct word is encoded once for the whole corpus
(see :mod:`eventide.llm.wordlookup`) and its ids are put at each of its positions. Decoding joins ids with the table of token bytes, whose size is
that of the vocabulary.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import column_type, gather
from eventide.llm.wordlookup import BLOCK_BYTES, STEP, Answers, look_up
from eventide.session import ship_code
from eventide.sources.tables import read_table

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and rank per line, the bytes in base64."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordIds(Answers):
    """The ids of one word as little-endian 32-bit numbers."""

    def __init__(self, ranks) -> None:
        self.ranks = ranks

    def start(self) -> None:
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=self.ranks.value,
                                          special_tokens={})

    def answer(self, word: bytes) -> bytes:
        return np.array(self.encoding.encode_ordinary(word.decode()), "<u4").tobytes()


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``id, n_tokens, ids`` for every row; ``ids`` holds little-endian unsigned 32-bit numbers.

    Each match of the split pattern is encoded by itself and special tokens are
    ordinary text. Null and empty texts have no tokens. Every input row gives one
    output row, also where ids are null or repeated; other columns are ignored. Tasks
    hold ``block_bytes`` of text at a time.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    return look_up(docs, id_col, text_col, split_pretokens, WordIds(ranks), partial(_ids, id_col=id_col),
                   f"`{id_col}` {column_type(docs, id_col)}, n_tokens long, ids binary", block_bytes=block_bytes)


def split_pretokens(text: pa.StringArray) -> tuple[np.ndarray, pa.Array]:
    """Cut texts before white space that follows another character.

    No match of the split pattern crosses such a cut and its lookahead never looks
    past one, so encoding the words apart gives the ids of the whole text. Where the
    character before may be white space outside ASCII there is no cut, which only
    makes a word longer.
    """
    offsets = np.frombuffer(text.buffers()[1], "<i4")[text.offset:text.offset + len(text) + 1].astype(np.int64)
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets -= offsets[0]
    white = WHITE[data]
    cuts = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    wide = np.isin(data[np.maximum(cuts - 3, 0)], (0xE1, 0xE2, 0xE3)) & (data[cuts - 1] >= 0x80)
    latin = (data[np.maximum(cuts - 2, 0)] == 0xC2) & np.isin(data[cuts - 1], (0x85, 0xA0))
    bounds = np.zeros(len(data) + 1, bool)
    bounds[cuts[~(wide | latin)]] = True
    bounds[offsets] = True
    bounds = np.flatnonzero(bounds)
    words = pa.Array.from_buffers(pa.string(), len(bounds) - 1,
                                  [None, pa.py_buffer(bounds.astype("<i4")), pa.py_buffer(data)])
    return np.searchsorted(bounds, offsets), words


def _ids(ids, starts, codes, values, value_starts, value_sizes, totals, fresh, id_col: str) -> pa.Table:
    flat = np.frombuffer(values, "<u4")
    first, size = value_starts // 4, value_sizes // 4
    tokens = np.concatenate([[0], np.cumsum(size[codes])])[starts]
    parts = [gather(flat, first[c], size[c]) for i in range(0, len(codes), STEP) for c in [codes[i:i + STEP]]]
    data = np.concatenate(parts) if parts else flat
    column = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(tokens * 4), pa.py_buffer(data)])
    return pa.table({id_col: ids, "n_tokens": np.diff(tokens), "ids": column.cast(pa.binary())})


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that the ids in ``ids_col`` stand for; null ids give null.

    The table of token bytes has one row per rank, so every task gets a copy.
    Bytes rather than text: ids that end inside a character are kept as they are.
    """
    spark = encoded.sparkSession
    ship_code(spark)
    ranks = read_ranks(ranks_path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = spark.sparkContext.broadcast(tokens)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != to)
    return encoded.drop(to).mapInArrow(partial(_decoded, table=table, ids_col=ids_col, to=to), f"{schema}, `{to}` binary")


def _decoded(batches: Iterator[pa.RecordBatch], table, ids_col: str, to: str) -> Iterator[pa.RecordBatch]:
    sizes = np.fromiter(map(len, table.value), np.int64, len(table.value))
    flat, firsts = np.frombuffer(b"".join(table.value), np.uint8), np.cumsum(sizes) - sizes
    for batch in batches:
        texts = []
        for ids in batch.column(ids_col):
            if not ids.is_valid:
                texts.append(None)
                continue
            own = np.frombuffer(ids.as_buffer(), "<u4")
            texts.append(b"".join(gather(flat, firsts[p], sizes[p]).tobytes()
                                  for i in range(0, len(own), STEP) for p in [own[i:i + STEP]]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, to])


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; report token counts and digests of ids and bytes."""
    path = default_ranks_path()
    coded = decode(encode(read_table(spark, data_dir, "documents"), path), path)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
