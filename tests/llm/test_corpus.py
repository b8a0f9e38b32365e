"""Corpus operators on small made-up tables, odd rows included, against brute force."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from eventide.llm import (bpe, contamination, language, lattice, pages, secrets, simhash, substrings,
                          templates)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key int, component_id string"
DRAW = random.Random(1)
WORDS = ["".join(DRAW.choices("abdeilmnorstu", k=DRAW.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=n))


def table(spark, texts: list, ids: list | None = None):
    """Documents with a null in every column somewhere and columns named like the operators' own."""
    ids = ids or list(range(len(texts)))
    rows = [(i, t, None if k % 5 == 0 else "en", None, None if t is None else len(t), "x", k, None) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " ", "\n\n", "one", "  two   spaces \t\n and\r\n more  ", "né à Zürich   x", "日本語 の テキスト  です", "a\x00b \x1c c", "🙂🙂 don't we'll",
       "same text here", "same text here", "x" * 30_000, prose(30_000)]


def test_bpe_round_trip(spark):
    path = bpe.default_ranks_path()
    texts = ODD + ["".join(DRAW.choices("aé \n\t 　'sM7.🙂", k=60)) for _ in range(200)]
    got = bpe.decode(bpe.encode(table(spark, texts), path), path).collect()
    whole = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text


def test_secrets_and_completed_parts(spark):
    # Credentials made up for the test.
    key, run = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = ODD + [f"é token = '{run}' and {key}", "password: token: abcdefgh", "passwd=abc secret=abcdef",
                   "login: maria then Zx81Kw02Lm93Qp47 at https://api.test.example/v1", "login: maria alone", f"{prose(200)} Zx81Kw02Lm93Qp47"]
    got = {r.doc_id: r for r in secrets.find_secrets(table(spark, texts)).collect()}
    n = len(ODD)
    assert got[n].strong == f"assign:2:{12 + 32 - 1}:".rstrip(":") + f",hex:11:43,access:49:{49 + 20}"
    assert got[n + 1].strong == "" and got[n + 2].strong == "assign:11:24"
    assert re.findall("[a-z]+(?=:)", got[n + 3].spans) == ["name", "value", "address"]
    assert got[n + 4].spans == got[n + 5].spans == "" and all(got[i].spans == "" for i in range(n))


def test_simhash_groups(spark):
    base = prose(400).split()
    near = [" ".join(base[:i] + ["other"] + base[i:]) for i in (3, 200, 399)]
    texts = ODD + [" ".join(base), " ".join(base).upper(), *near] + [prose(60) for _ in range(60)]
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}

    def mark(text):
        parts = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(parts[i:i + 3]), 42) for i in range(max(1, len(parts) - 2))] if parts else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    marks, root = [mark(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 2) for i in range(len(texts))]
    assert {i: (r.fingerprint % 2 ** 64, r.component_id) for i, r in got.items()} == dict(enumerate(zip(marks, root)))
    kept = simhash.keep_one_of_each(table(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(root) and kept.columns == table(spark, texts).columns


def test_close_fingerprints_are_all_found(spark):
    marks = {DRAW.getrandbits(64) for _ in range(100)}
    marks |= {m ^ 1 << DRAW.randrange(64) ^ 0 for m in marks} | {m ^ 1 << DRAW.randrange(64) ^ 1 << DRAW.randrange(64) for m in marks}
    signed = sorted(m - 2 ** 64 if m >> 63 else m for m in marks)
    got = {tuple(r) for r in simhash.close_fingerprints(spark.createDataFrame([(m,) for m in signed], "m long")).collect()}
    assert got == {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) % 2 ** 64).bit_count() <= 2}


def test_repeated_passages(spark):
    shared, long = prose(50), prose(120)
    texts = ODD + [shared, f"{prose(30)} {shared} {prose(9)}", long, f"{prose(5)} {long[long.index(' ') + 1:]}", prose(49), "la " * 300, "la " * 200]
    ids = list(range(100, 100 + len(texts)))[::-1]
    got = {r.doc_id: r for r in substrings.drop_repeats(table(spark, texts, ids)).collect()}
    first: dict = {}
    for i, text in sorted(zip(ids, texts)):
        words = (text or "").encode().split()
        gone, own = set(), []
        for k in range(len(words) - 49):
            window = tuple(words[k:k + 50])
            gone.update(range(k, k + 50) if window in first else ())
            own.append(window)
        first.update(dict.fromkeys(own))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), len(gone), kept)


def test_windows_of_all_chunks_are_read():
    chunks = pa.chunked_array([pa.array([b"", b"abcdef"])[1:], pa.array([], pa.binary()), pa.array([b"ghijkl" * 2, b"mnopqr"])])
    sizes, raw = substrings._joined(chunks)
    assert sizes.tolist() == [6, 12, 6] and raw.tobytes() == b"abcdefghijklghijklmnopqr"


def test_recurring_templates_go(spark):
    texts = [f"{prose(20)}\nPage {i} of {2 * i} pages in this set\n{prose(15)}" for i in range(20)] + ODD
    got = {r.doc_id: r for r in templates.drop_recurring_lines(table(spark, texts)).collect()}
    assert "Page 0" in got[0].text and got[0].n_dropped == 0
    for i in range(1, 20):
        assert got[i].text.split("\n") == texts[i].split("\n")[::2] and got[i].n_dropped == 1
    assert [got[20 + i].text for i in range(len(ODD))] == ODD


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 32))
    vectors[100:140] = vectors[0] + rng.normal(size=(40, 32)) * 0.2
    vectors[140:150] = vectors[1]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0] * 5]
    got = lattice.link_vectors(spark.createDataFrame(rows + list(enumerate(odd, 300)), "vec_id long, embedding array<double>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = near.sum(1) - 1
    assert len(got) == 306 and links.sum() > 100
    right = sum(r.n_links == (links[r.vec_id] if r.vec_id < 300 else 0) for r in got)
    assert right >= 0.97 * 306
    assert all(r.kept == (r.component_id == r.vec_id) for r in got) and {r.component_id for r in got if 140 <= r.vec_id < 150} == {1}


def test_vectors_of_a_split_cell_all_meet(spark, monkeypatch):
    monkeypatch.setattr(lattice, "PART", 5)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=16) + draw.normal(size=(40, 16)) * 1e-4
    got = lattice.link_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    assert len(got) == 40 and {(r.n_links, r.component_id) for r in got} == {(39, 0)}


def test_languages_on_held_out_texts(spark):
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sche", "ung", "ver", "keit"], "ru": ["да", "нет", "мы", "вот"]}
    text = lambda lang, n: " ".join("".join(DRAW.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(text(lang, 40), lang) for lang in parts for _ in range(20)] + [(None, "aa"), ("kalo", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = [text(lang, 30) for lang in parts] + [text("aa", 20) + " " + text("bb", 60), None, "", "12 ... 🙂", "日本"]
    got = {r.doc_id: r for r in language.identify(table(spark, texts), model).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["aa", "bb", "ru", "bb", "und", "und", "und"] and got[7].lang_pred in parts
    assert [s.lang for s in got[3].spans] == ["aa", "bb"] and 0 < got[3].score < 1
    assert language.train(spark.createDataFrame([], "text string, lang string")).languages == []


def test_main_text_of_pages(spark):
    html = """<html><head><title>t</title><script>x="<p>no</p>"</script></head><body><nav><a>Home</a></nav><div class="ad">Buy this now</div>
    <article><h1>A &amp; B</h1><p>First  paragraph,\n with several words in it &lt;here&gt;.<p>Second one, which is a little longer than the first one was.</article>
    <div id="comments"><p>Nice text, thanks.</p></div><form>Sign up</form><footer>&copy; 2024</footer></body>"""
    got = pages.extract(spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<p"), (5, "<" * 5000)], "page_id long, html string"), ["page_id"])
    got = {r.page_id: r.text for r in got.collect()}
    assert got[1] == "A & B\nFirst paragraph, with several words in it <here>.\nSecond one, which is a little longer than the first one was."
    assert got[2] == got[3] == "" and len(got) == 5


def test_short_articles_stay_whole_and_broken_tags_are_read_once():
    trees = pages.fitted()
    page = "<html><body><nav><ul><li><a>Home</a></li></ul></nav><div class='ad'>Buy this now.</div><article><h1>{0}</h1><p><b>{0}</b></article></body></html>"
    for heading in ("Rain. Snow.", "One", "A short note"):
        assert pages.main_text([page.format(heading)], trees) == [f"{heading}\n{heading}"]
    for broken in ("<a ", "<a '", "<script ", "<!", "<a\"'"):
        took = []
        for n in (20_000, 200_000):
            begin = time.process_time()
            pages.parse(broken * n)
            took.append(time.process_time() - begin)
        assert took[1] < 40 * took[0] + 0.5


def test_no_pages_give_no_texts(spark):
    assert pages.extract(spark.createDataFrame([], "page_id long, html string"), ["page_id"]).count() == 0
    assert lattice.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_benchmark_leaks(spark):
    items = [prose(n) + "." for n in (16, 30, 55)]
    words = items[1].split()
    paraphrase = " ".join(w for i, w in enumerate(words) if i % 6 != 2)
    texts = ODD + [f"{prose(90)} {items[0].upper()} {prose(90)}", f"{prose(20)} {paraphrase} {prose(9)}", items[2]] + [prose(200) for _ in range(60)]
    benchmark = spark.createDataFrame([*enumerate(items), (3, None), (4, "")], "item_id long, text string")
    got = contamination.find_leaks(table(spark, texts), benchmark).collect()
    n = len(ODD)
    assert {(r.id, r.item_id) for r in got} == {(n, 0), (n + 1, 1), (n + 2, 2)}
    assert contamination.drop_leaking(table(spark, texts), benchmark).count() == len(texts) - 3


def test_reordered_items_are_found_by_cosine(spark):
    *parts, answer = (prose(n) for n in (9, 9, 9, 9))
    turned = " ".join(reversed(parts))
    texts = [f"{prose(40)} {turned} {answer} {prose(40)}", f"{prose(40)} {turned} {prose(40)}"] + [prose(200) for _ in range(80)]
    benchmark = spark.createDataFrame([(0, " ".join([*parts, answer]), answer)], "item_id long, text string, answer string")
    got = contamination.find_leaks(table(spark, texts), benchmark).collect()
    assert [r.id for r in got] == [0] and got[0].in_order < contamination.PARAPHRASE and got[0].cosine >= contamination.CLOSE


def test_a_large_benchmark_is_searched_for_in_parts(spark, monkeypatch):
    monkeypatch.setattr(contamination, "PART_BYTES", 300)
    items = [prose(30) for _ in range(6)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = contamination.find_leaks(table(spark, [prose(50) + " " + item for item in items] + [None]), benchmark).collect()
    assert {(r.id, r.item_id) for r in got} == {(i, i) for i in range(6)}


def test_items_among_repeated_words_are_found(spark):
    items = [prose(17), "banner " + prose(16)]
    texts = [f"{'banner ' * 70}{items[0]}{' banner' * 70}"] + [prose(100) for _ in range(60)]
    found = contamination.find_leaks(table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.id, r.item_id) for r in found} == {(0, 0)}
