"""Find documents that hold passages of a benchmark, also paraphrased ones.

The items are the stated query set; every document is searched. Documents are
first written as the item words they hold. Passages become TF-IDF vectors over the
informative item words, and a randomised SVD, summed up by Spark over all passages,
gives the latent space in which passages and items are compared by cosine. An item
is found if its words stand in a passage in order: nearly all of them, or most of
them together with the item's answer. In a passage that is close in the latent space,
fewer of them are enough beside the answer, so reworded and reordered items are found.
Every passage that holds enough of the item's rarer words is checked too, whatever its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import column_type, gather, parts_by_size, save, split_words
from eventide.session import ship_code
from eventide.sources.tables import read_table

#: Latent dimensions, and further ones for the sketch.
DIMENSIONS, SPARE = 96, 16
#: Share of an item's words in order: by itself, and if the answer is there too.
VERBATIM, PARAPHRASE, ANSWER = 0.8, 0.6, 0.75
#: Cosine of a passage that is close to an item, and the share of words in order that it needs beside the answer.
CLOSE, REWORDED = 0.75, 0.4
#: Bytes of benchmark text that tasks hold at a time; a larger benchmark is searched for in parts.
PART_BYTES = 64_000_000
#: Words in more than this share of documents inform little; each item keeps its rarest ones all the same.
COMMON, RAREST = 0.01, 8
#: Words of documents compared at a time, unless one document has more.
WORDS = 30_000


class Items:
    """Benchmark items as word numbers, with weights and latent vectors once they are known.

    ``answers`` gives each item's answer. Without one, its last sentence is taken for it.
    """

    def __init__(self, ids: list, texts: list[str], answers: list[str | None]) -> None:
        words = [t.encode().lower().split() for t in texts]
        self.ids = ids
        self.names = sorted({w for own in words for w in own})
        number = {w: i + 1 for i, w in enumerate(self.names)}
        self.words = [np.array([number[w] for w in own], np.int64) for own in words]
        ends = [a.encode().lower().split() if a else _last_sentence(own) for a, own in zip(answers, words)]
        self.answers = [np.array([number.get(w, 0) for w in own], np.int64) for own in ends]
        self.reach = np.array([1 << max(4, int(len(own) - 1).bit_length()) for own in self.words])

    def weigh(self, docs_with: np.ndarray, docs: int) -> None:
        """TF-IDF weights from the number of documents that hold each word."""
        informative = docs_with <= COMMON * docs
        for own in self.words:
            rare = np.unique(own)
            informative[rare[np.argsort(docs_with[rare], kind="stable")[:RAREST]]] = True
        informative[0] = False
        self.weight = np.where(informative, np.log((1 + docs) / (1 + docs_with)) + 1, 0)
        self._index(docs_with)

    def _index(self, docs_with: np.ndarray) -> None:
        """Each item's rarer words, and how many of them any passage has that holds the item.

        At most ``spare`` words of an item may be missing. So of its ``spare + needed`` rarest
        words, repeated ones included, at least ``needed`` are there. Two are needed at least.
        """
        words, times, sizes, self.needed = [], [], [], np.zeros(len(self.words), np.int64)
        for i, own in enumerate(self.words):
            least = int(np.ceil(PARAPHRASE * len(own) - 1e-9))
            self.needed[i] = max(2, (least + 1) // 2)
            rarest = own[np.lexsort((own, docs_with[own]))][:len(own) - least + self.needed[i]]
            found, n = np.unique(rarest, return_counts=True)
            words.append(found)
            times.append(n)
            sizes.append(len(found))
        words = np.concatenate(words)
        self.entry_item, self.entry_times = np.repeat(np.arange(len(sizes)), sizes), np.concatenate(times)
        self.entries = np.argsort(words, kind="stable")
        self.entries_of = np.bincount(words, minlength=len(docs_with))
        self.first_entry = np.cumsum(self.entries_of) - self.entries_of

    def project(self, basis: np.ndarray) -> None:
        self.basis = (basis * self.weight[:, None]).astype(np.float32)
        latent = np.stack([self.basis[own].sum(0) for own in self.words])
        self.latent = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)


def _last_sentence(words: list[bytes]) -> list[bytes]:
    ends = [i + 1 for i, w in enumerate(words[:-1]) if w.endswith((b".", b"?", b"!"))]
    return words[ends[-1]:] if ends else words[-RAREST:]


def _item_words(batches: Iterator[pa.RecordBatch], names) -> Iterator[pa.RecordBatch]:
    known = pa.array(names.value, pa.binary()).cast(pa.string())
    for batch in (part for batch in batches for part in parts_by_size(batch, 2, 2_000_000)):
        starts, words = split_words(pc.ascii_lower(batch.column(2)))
        codes = pc.fill_null(pc.add(pc.index_in(words, value_set=known), 1), 0).to_numpy(zero_copy_only=False).astype("<u4")
        raw = pa.Array.from_buffers(pa.large_binary(), batch.num_rows,
                                    [None, pa.py_buffer(starts.astype(np.int64) * 4), pa.py_buffer(codes)])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), raw.cast(pa.binary())], ["id", "key", "words"])


def _documents_with(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size, np.int64)
    for batch in batches:
        for words in batch.column(0):
            found = np.bincount(np.frombuffer(words.as_buffer(), "<u4"), minlength=1) > 0
            total[:len(found)] += found
            total[0] += not (len(found) and found[0])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["word", "n"])


def _passages(codes: np.ndarray, starts: np.ndarray, weight: np.ndarray, reach: int) -> tuple[np.ndarray, ...]:
    """Overlapping passages of twice ``reach`` words with two informative words or more.

    An item of up to ``reach`` words that stands in a document lies whole in one of them. Returns
    the places of informative words, and each passage's document, first word and range of places.
    """
    at = np.flatnonzero(weight[codes] > 0)
    doc = np.searchsorted(starts, at, "right") - 1
    step = (at - starts[doc]) // reach
    # A word lies in the passage that starts at its own step and in the one before.
    doc, step = (np.concatenate([x, y]) for x, y in ((doc, doc), (step, np.maximum(step - 1, 0))))
    width = int(step.max()) + 1 if len(step) else 1
    passage = np.unique(doc * width + step)
    doc, step = passage // width, passage % width
    begin = starts[doc] + step * reach
    first, last = np.searchsorted(at, begin), np.searchsorted(at, np.minimum(begin + 2 * reach, starts[doc + 1]))
    enough = last - first > 1
    return at, doc[enough], begin[enough], first[enough], last[enough]


def _chunks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in parts_by_size(batch, column, 4 * WORDS):
            words = [np.frombuffer(w.as_buffer(), "<u4") for w in part.column(column)]
            yield part, np.concatenate(words).astype(np.int64), np.cumsum([0, *map(len, words)])


def _vectors(table: np.ndarray, codes, at, first, last) -> np.ndarray:
    sums = np.concatenate([np.zeros((1, table.shape[1])), np.cumsum(table[codes[at]], 0, dtype=np.float64)])
    return sums[last] - sums[first]


def _sketch(batches: Iterator[pa.RecordBatch], shared, noise: int) -> Iterator[pa.RecordBatch]:
    """This task's part of the products of the passages' transpose, the passages and a random matrix."""
    items = shared.value
    random = _random(len(items.weight), noise) * items.weight[:, None]
    total = np.zeros((len(items.weight), noise))
    reach = int(np.median(items.reach))
    for _, codes, starts in _chunks(batches, 0):
        at, _, _, first, last = _passages(codes, starts, items.weight, reach)
        seen = _vectors(random, codes, at, first, last)
        # Each place gets the sum over the passages that hold it.
        change = np.zeros((len(at) + 1, noise))
        np.add.at(change, first, seen)
        np.add.at(change, last, -seen)
        order = np.argsort(codes[at], kind="stable")
        if len(order):
            own = codes[at][order]
            lead = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            total[own[lead]] += np.add.reduceat(np.cumsum(change, 0)[:-1][order], lead)
    found = np.flatnonzero(total.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(list(total[found] * items.weight[found, None]),
                                                                pa.list_(pa.float64()))], ["word", "row"])


def _random(words: int, noise: int) -> np.ndarray:
    return np.random.default_rng(5).normal(size=(words, noise))


def _candidates(codes: np.ndarray, starts: np.ndarray, items: Items) -> tuple[np.ndarray, ...]:
    """Document, first word and item of each passage that holds enough of the item's rarer words.

    Passages have twice the item's reach and overlap by half, as in ``_passages``.
    """
    at = np.flatnonzero(items.entries_of[codes])
    sizes = items.entries_of[codes[at]]
    entry = items.entries[gather(np.arange(len(items.entries)), items.first_entry[codes[at]], sizes)]
    doc = np.searchsorted(starts, at, "right") - 1
    doc, place = np.repeat(doc, sizes), np.repeat(at - starts[doc], sizes)
    step = place // items.reach[items.entry_item[entry]]
    width = int(step.max()) + 1 if len(step) else 1
    # Sorted by passage and then by item, each word once.
    held = np.unique(np.concatenate([(doc * width + s) * len(items.entries) + entry for s in (step, np.maximum(step - 1, 0))]))
    passage, entry = held // len(items.entries), held % len(items.entries)
    item = items.entry_item[entry]
    lead = np.flatnonzero(np.concatenate([[True], (np.diff(passage) != 0) | (np.diff(item) != 0)])[:len(held)])
    words = np.add.reduceat(items.entry_times[entry], lead) if len(lead) else lead
    lead = lead[words >= items.needed[item[lead]]]
    doc, item = passage[lead] // width, item[lead]
    return doc, starts[doc] + passage[lead] % width * items.reach[item], item


def _close(codes: np.ndarray, starts: np.ndarray, items: Items) -> tuple[np.ndarray, ...]:
    """Document, first word and item of each passage whose latent vector is close to the item's."""
    found = []
    for reach in np.unique(items.reach):
        own = np.flatnonzero(items.reach == reach)
        at, doc, begin, first, last = _passages(codes, starts, items.weight, int(reach))
        latent = _vectors(items.basis, codes, at, first, last).astype(np.float32)
        size = np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        for i in range(0, len(latent), 4096):
            passage, item = np.nonzero(latent[i:i + 4096] @ items.latent[own].T >= CLOSE * size[i:i + 4096])
            found.append((doc[i + passage], begin[i + passage], own[item]))
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _places(item: np.ndarray) -> dict[int, int]:
    """By word, a bit for each of its places in the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def _in_order(places: dict[int, int], length: int, passage: list[int]) -> int:
    """Length of the longest common subsequence, a bit per item word."""
    full = (1 << length) - 1
    row = full
    for word in passage:
        if word in places:
            hit = row & places[word]
            row = (row + hit | row - hit) & full
    return length - row.bit_count()


def _search(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    items = shared.value
    words, answers = ([(_places(own), len(own)) for own in texts] for texts in (items.words, items.answers))
    for part, codes, starts in _chunks(batches, 2):
        best: dict[tuple[int, int], tuple] = {}
        by_words, by_cosine = _candidates(codes, starts, items), _close(codes, starts, items)
        for doc, begin, item in {*zip(*(found.tolist() for found in by_words)), *zip(*(found.tolist() for found in by_cosine))}:
            passage = codes[begin:min(begin + 2 * items.reach[item], starts[doc + 1])]
            held = passage.tolist()
            share = _in_order(*words[item], held) / words[item][1]
            if share < REWORDED:
                continue
            answer = _in_order(*answers[item], held) / max(answers[item][1], 1)
            if share < VERBATIM and answer < ANSWER:
                continue
            latent = items.basis[passage].sum(0, dtype=np.float64)
            cosine = latent @ items.latent[item] / max(np.linalg.norm(latent), 1e-9)
            if share >= PARAPHRASE or cosine >= CLOSE:
                found = (share, answer, float(cosine), int(begin - starts[doc]))
                best[doc, item] = max(best.get((doc, item), found), found)
        if best:
            rows = pa.array([d for d, _ in best])
            share, answer, cosine, start = zip(*best.values())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(rows), part.column(1).take(rows), pa.array([items.ids[i] for _, i in best]),
                 pa.array(cosine), pa.array(share), pa.array(answer), pa.array(start, pa.int64())],
                ["id", "key", "item_id", "cosine", "in_order", "answer", "start"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, key, item_id, cosine, in_order, answer, start``: a row per document and item found in it.

    ``benchmark`` has ``item_id``, ``text`` and perhaps ``answer``; items without a word are left out. Tasks
    hold it, a large one in parts of ``PART_BYTES``. ``in_order`` and ``answer`` are shares of the item's and
    its answer's words, ``start`` the first word of the passage and ``key`` a hash of the text. Null texts
    hold nothing. Documents with equal id and text are found once each.
    """
    parts = -(-(benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)
    if parts > 1:
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
        return reduce(DataFrame.union, (_find(docs, benchmark.where(part == i), id_col, text_col) for i in range(parts)))
    return _find(docs, benchmark, id_col, text_col)


def _find(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    ship_code(spark)
    columns = ["item_id", "text"] + ["answer"] * ("answer" in benchmark.columns)
    rows = [r for r in benchmark.select(*columns).where("item_id is not null").collect() if (r["text"] or "").split()]
    kind = f"id {column_type(docs, id_col)}, key long"
    schema = f"{kind}, item_id {column_type(benchmark, 'item_id')}, cosine double, in_order double, answer double, start long"
    if not rows:
        return spark.createDataFrame([], schema)
    items = Items([r["item_id"] for r in rows], [r["text"] for r in rows], [r["answer"] if len(r) > 2 else None for r in rows])
    names, size = spark.sparkContext.broadcast(items.names), len(items.names) + 1
    coded = save(docs.select(F.col(id_col), F.coalesce(F.xxhash64(text_col), F.lit(0)).alias("key"), text_col).mapInArrow(
        partial(_item_words, names=names), f"{kind}, words binary"), "item-words")

    held = coded.select("words").mapInArrow(partial(_documents_with, size=size), "word long, n long").groupBy("word").sum("n").collect()
    docs_with = np.zeros(size)
    for word, n in held:
        docs_with[word] = n
    items.weigh(docs_with, max(int(docs_with[0]), 1))

    noise = DIMENSIONS + SPARE
    shared = spark.sparkContext.broadcast(items)
    parts = coded.select("words").mapInArrow(partial(_sketch, shared=shared, noise=noise), "word long, row array<double>")
    summed = parts.groupBy("word").agg(F.array(*(F.sum(F.col("row")[i]) for i in range(noise))).alias("row")).collect()
    product = np.zeros((size, noise))
    for word, row in summed:
        product[word] = row
    # The items count as passages too, so their words are in the space even if no document has them.
    random = _random(size, noise)
    for own in items.words:
        found, n = np.unique(own, return_counts=True)
        vector = n * items.weight[found]
        product[found] += np.outer(vector, vector @ random[found])
    values, turn = np.linalg.eigh(random.T @ product)
    good = values > values.max() * 1e-10
    basis, _, _ = np.linalg.svd(product @ (turn[:, good] / np.sqrt(values[good])), full_matrices=False)
    items.project(basis[:, :DIMENSIONS])
    return coded.mapInArrow(partial(_search, shared=spark.sparkContext.broadcast(items)), schema)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark item was found, all columns as they were."""
    leaks = find_leaks(docs, benchmark, id_col, text_col).select(F.col("id").alias("_eventide_id"), F.col("key").alias("_eventide_key")).distinct()
    own = F.coalesce(F.xxhash64(text_col), F.lit(0))
    return docs.join(leaks, F.col(id_col).eqNullSafe(F.col("_eventide_id")) & (own == F.col("_eventide_key")), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id").drop("key")
