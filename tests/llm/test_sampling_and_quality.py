"""Resampling and quality rules against plain Python on odd texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from eventide.llm import quality, resampling

DRAW = random.Random(5)
SCHEMA = "doc_id long, text string, id string, rank int, n_words string, score string"
WORDS = ["".join(DRAW.choices("abdeilmnorstu", k=DRAW.randint(2, 8))) for _ in range(60)] + ["the", "de", "and", "été", "x7"]
ODD = [None, "", " ", "\n\n", "one", "  two   spaces \t\n and\r\n more  ", "né à Zürich   x", "日本語 の テキスト", "a\x00b \x1c c", "🙂🙂 don't we'll",
       "same text " * 12, "same text " * 12, "x" * 300 + " " + "y" * 65 + " z", "a\nb\na\n\n\na\n b\nb", "# * $ % & | < >"]


def prose(n: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=n))


def table(spark, texts: list, ids: list | None = None):
    return spark.createDataFrame([(i, t, "x", 1, None, None) for i, t in zip(ids or range(len(texts)), texts)], SCHEMA).repartition(5)


def features(text: str | None) -> tuple[int, list[bytes]]:
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return len(words), [b" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_word_runs_are_hashed_across_pieces(monkeypatch):
    monkeypatch.setattr(resampling, "CHUNK", 7)
    monkeypatch.setattr(resampling, "PIECE", 500)
    texts, at, got = ODD + [prose(40), "y" * 70, prose(3)], 0, Counter()
    for words in resampling._words(pa.array(texts)):
        got.update((at + int(r), int(b)) for bucket, row in words.runs() for b, r in zip(bucket, row))
        at += len(words.counts)
    assert got == Counter((i, zlib.crc32(f) % 10000) for i, t in enumerate(texts) for f in features(t)[1])


@pytest.mark.parametrize("few", [4096, 3])
def test_drawn_documents_equal_a_full_sort(spark, monkeypatch, few):
    monkeypatch.setattr(resampling, "FEW", few)
    texts = ODD + [prose(DRAW.randint(15, 60)) for _ in range(300)] + [prose(3000)]
    ids = [*range(len(texts) - 40), *[7] * 20, *[None] * 20]
    target = [prose(30) for _ in range(5)] + [None, ""]
    s, t = (Counter(zlib.crc32(f) % 10000 for x in group for f in features(x)[1]) for group in (texts, target))
    S, T = s.total(), t.total()
    want = []
    for i, text in zip(ids, texts):
        n, own = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000)))) for b in (zlib.crc32(f) % 10000 for f in own))
        h = int(sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append([n >= 20, i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))])
    able = sorted((w for w in want if w[0]), key=lambda w: (-w[4], w[1] is None, w[1] or 0))
    drawn = [(w[1], w[4], k) for k, w in enumerate(able[:5 * len(able) // 100], 1)]
    got = resampling.resample(table(spark, texts, ids), table(spark, target)).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(tuple(w[1:]) for w in want)
    assert sorted(((r.doc_id, r.score, r["rank"]) for r in got if r["rank"]), key=lambda r: r[2]) == drawn and len(drawn) > 10


def test_nothing_is_drawn_from_nothing(spark):
    assert resampling.resample(table(spark, []), table(spark, [])).count() == 0
    got = resampling.resample(table(spark, ODD[:9]), table(spark, [])).collect()
    assert len(got) == 9 and all(r["rank"] is None for r in got)


def test_measures_equal_plain_counts(spark):
    passage = prose(11)
    texts = ODD + [prose(50), f"{passage} {prose(30)} {passage} {prose(5)} {passage}", f"{passage} {passage}", "la " * 40, prose(4000) + " " + passage * 2]
    got = {r.doc_id: r for r in quality.judge(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeat = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeat))
        assert ("short" in r.base_broken) == (len(words) < 20) and ("repeated_passages" in r.base_broken) == (100 * len(repeat) > 30 * len(words))


def test_rules_leave_prose_and_catch_junk(spark):
    good = "The house is old, and it was built by the river for a man of the town. " * 1 + prose(30)
    texts = [good, " | ".join(prose(60).split()), "%%% ".join(good.split()), "\n".join(["- " + w for w in good.split()]), "Buy now\n" * 15]
    got = {r.doc_id: r.rules_broken for r in quality.judge(table(spark, texts)).collect()}
    assert got[0] == [] and "symbols" in got[1] and "symbols" in got[2] and "list_lines" in got[3] and "repeated_lines" in got[4]
    assert quality.judge(table(spark, [])).count() == 0
