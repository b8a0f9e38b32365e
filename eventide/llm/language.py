"""Language of texts, span by span.

Each word gets a score per language from counts of its letter triples. The script
of its letters narrows the languages it may belong to. A Viterbi pass with a price
for every change of language then labels the words, so a text in several languages
falls into spans. Counts come from all labelled rows, summed by Spark; the model
holds one number per language and triple bucket, whatever the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import column_type
from eventide.session import ship_code
from eventide.sources.tables import read_table

BUCKETS = 1 << 16
#: Log-likelihood a change of language has to win back.
SWITCH = 12.0
UNKNOWN = "und"
#: A language uses a script if at least this share of its letters is written in it.
SCRIPT_SHARE = 0.02
#: First code point of each range and its script; 0 stands for letters of any other script.
SCRIPTS = [(0x0000, 1), (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0780, 0), (0x0900, 7),
           (0x0980, 0), (0x0E00, 8), (0x0E80, 0), (0x10A0, 9), (0x1100, 10), (0x1200, 0), (0x1E00, 1), (0x1F00, 2),
           (0x2000, 0), (0x2C60, 1), (0x2C80, 0), (0x3040, 11), (0x3100, 0), (0x3400, 12), (0xA000, 0), (0xAC00, 10),
           (0xD7B0, 0), (0xF900, 12), (0xFB00, 1), (0xFB1D, 5), (0xFB50, 6), (0xFE00, 0), (0xFF21, 1), (0xFF66, 11),
           (0xFFA0, 0), (0x20000, 12), (0x32000, 0)]
N_SCRIPTS = 13
#: Letters handled at a time; bounds what a task holds beside its batch.
STEP = 500_000


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter, or zero; and its script."""
    lower, script = np.zeros(0x110000, np.uint32), np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower[point] = ord(char.lower()[0])
    edges = [*(start for start, _ in SCRIPTS), 0x110000]
    for (start, which), end in zip(SCRIPTS, edges[1:]):
        script[start:end] = which
    return lower, script


def _triples(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Places of letters, their triple buckets and scripts, first letters of words, and texts' first places."""
    lower, script = _letters()
    points = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    letters = lower[points]
    at = np.flatnonzero(letters)
    mixed = letters[at - 1] * np.uint32(0x9E3779B1) ^ letters[at] * np.uint32(0x85EBCA77) ^ letters[at + 1] * np.uint32(0xC2B2AE3D)
    bucket = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    first = np.flatnonzero(letters[at - 1] == 0)
    return at, bucket, script[points[at]], first, starts


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, list[str]]]:
    texts, size, first = [], 0, 0
    for i, text in enumerate(batch.column(column)):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= STEP:
            yield first, texts
            texts, size, first = [], 0, i + 1
    if texts:
        yield first, texts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = np.array(batch.column(1).to_pylist(), object)
        for first, texts in _slices(batch, 0):
            at, bucket, script, _, starts = _triples(texts)
            text_of = np.searchsorted(starts, at, "right") - 1
            own = labels[first:first + len(texts)]
            for lang in set(own.tolist()):
                mine = (own == lang)[text_of]
                total = counts.setdefault(lang, np.zeros(BUCKETS + N_SCRIPTS, np.int64))
                total[:BUCKETS] += np.bincount(bucket[mine], minlength=BUCKETS)
                total[BUCKETS:] += np.bincount(script[mine], minlength=N_SCRIPTS)
    for lang, total in counts.items():
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(total[found])],
                                         ["lang", "bucket", "n"])


class LanguageModel:
    """Scores per triple bucket and language, and the scripts each language uses."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        self.languages = languages
        triples, scripts = counts[:, :BUCKETS] + 0.1, counts[:, BUCKETS:]
        self.scores = np.log(triples / triples.sum(1, keepdims=True)).T.astype(np.float32)
        self.uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count letter triples of all labelled rows; rows with a null text or language teach nothing."""
    ship_code(labelled.sparkSession)
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(text_col, lang_col)
    counts = rows.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + N_SCRIPTS))
    table[[bisect_right(languages, x) - 1 for x in found["lang"]], found["bucket"].astype(int)] = found["n"]
    return LanguageModel(languages, table)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score, spans`` for every row.

    ``spans`` lists ``start, stop, lang`` in characters; ``lang_pred`` is the language
    of most letters (the first in order if tied) and ``score`` its share of them. Null
    texts, texts without a letter, and all texts of a model that learned no language
    are ``und`` with score 0.
    """
    spark = docs.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(model)
    return docs.select(id_col, text_col).mapInArrow(
        partial(_identify, shared=shared, id_col=id_col),
        f"`{id_col}` {column_type(docs, id_col)}, lang_pred string, score double, "
        "spans array<struct<start: int, stop: int, lang: string>>")


def _identify(batches: Iterator[pa.RecordBatch], shared, id_col: str) -> Iterator[pa.RecordBatch]:
    model = shared.value
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("lang", pa.string())]))
    for batch in batches:
        found = _label_all(batch.column(1), model)
        langs, scores, spans = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                          pa.array(spans, spans_type)], [id_col, "lang_pred", "score", "spans"])


def keep_known(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows whose language is not ``und``, all columns as they were; a null language is filled in."""
    spark = docs.sparkSession
    ship_code(spark)
    return docs.mapInArrow(partial(_keep_known, shared=spark.sparkContext.broadcast(model), text_col=text_col,
                                   lang_col=lang_col), docs.schema)


def _keep_known(batches: Iterator[pa.RecordBatch], shared, text_col: str, lang_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        found = pa.array([lang for lang, *_ in _label_all(batch.column(names.index(text_col)), shared.value)], pa.string())
        filled = pc.coalesce(batch.column(lang_col), found)
        columns = [filled if name == lang_col else column for name, column in zip(names, batch.columns)]
        yield pa.RecordBatch.from_arrays(columns, names).filter(pc.not_equal(found, UNKNOWN))


def _label_all(texts: pa.Array, model: LanguageModel) -> list[tuple[str, float, list[dict]]]:
    """:func:`label` for a column, texts of like length together, since the longest sets the steps of all."""
    sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy()
    order = np.argsort(sizes, kind="stable")
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes[order], dtype=np.int64) // STEP)) + 1
    out: list = [None] * len(texts)
    for own in np.split(order, cuts):
        for i, found in zip(own.tolist(), label([texts[i].as_py() or "" for i in own.tolist()], model)):
            out[i] = found
    return out


def label(texts: list[str], model: LanguageModel) -> list[tuple[str, float, list[dict]]]:
    """Language, score and spans of each text."""
    names, n = model.languages, len(model.languages)
    at, bucket, script, first, starts = _triples(texts)
    if not n or not len(at):
        return [(UNKNOWN, 0.0, [])] * len(texts)
    words = np.add.reduceat(model.scores[bucket], first, axis=0)
    allowed = model.uses[:, script[first]].T
    words[~allowed & allowed.any(1, keepdims=True)] -= 1000
    word_starts = np.searchsorted(at[first], starts)
    path = _viterbi(words, word_starts)
    sizes = np.diff(np.concatenate([first, [len(at)]]))
    ends = at[first + sizes - 1] + 1
    text_of = np.repeat(np.arange(len(texts)), np.diff(word_starts))
    letters = np.bincount(text_of * n + path, sizes, len(texts) * n).reshape(-1, n)
    best, total = letters.argmax(1), letters.sum(1)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(path) != 0) | (np.diff(text_of) != 0)]))
    last = np.concatenate([new[1:], [len(path)]]) - 1
    spans: list[list[dict]] = [[] for _ in texts]
    for t, a, b, k in zip(text_of[new].tolist(), (at[first[new]] - starts[text_of[new]]).tolist(),
                          (ends[last] - starts[text_of[new]]).tolist(), path[new].tolist()):
        spans[t].append({"start": a, "stop": b, "lang": names[k]})
    return [(names[k], float(row[k] / all_letters), own) if all_letters else (UNKNOWN, 0.0, [])
            for k, row, all_letters, own in zip(best, letters, total, spans)]


def _viterbi(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The best language of every word, all texts side by side, the longest first."""
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = starts[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    switched, source = np.zeros(words.shape, bool), np.zeros(len(words), np.int64)
    value = np.zeros((len(sizes), words.shape[1]), np.float32)
    for step, m in enumerate(active):
        here, now = begin[:m] + step, value[:m]
        if step:
            source[here] = now.argmax(1)
            changed = now.max(1, keepdims=True) - SWITCH
            switched[here] = changed > now
            np.maximum(now, changed, out=now)
        now += words[here]
    path = np.zeros(len(words), np.int64)
    state = value.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        m = active[step]
        here = begin[:m] + step
        path[here] = state[:m]
        state[:m] = np.where(switched[here, state[:m]], source[here], state[:m])
    return path


def _remainder(id_col: str, parts: int):
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from two thirds of the labelled documents, chosen by their id, and label all of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(_remainder("doc_id", 3) != 1))
    found = identify(docs, model)
    return found.select("doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
