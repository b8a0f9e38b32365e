"""Jobs without a SQL statement, checked against brute force, round trips and laws."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.plans import files, models, numbers, postindex, topics, wordstreams
from eventide.session import work_dir


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3, x86, 32 bits, unsigned."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = (int.from_bytes(data[n:], "little") * c1) & 0xFFFFFFFF
    k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
    h ^= (k * c2) & 0xFFFFFFFF
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h


def test_murmur3_published_values():
    assert [murmur3_32(t, 0) for t in (b"", b"test", b"Hello, world!")] == [0, 0xBA6BD213, 0xC0363E43]


def test_hashed_term_counts_brute_force(spark, small):
    got = {r.bucket: r.n_terms for r in models.hashed_term_counts(spark, small).collect()}
    stops = {r[0].strip().lower() for r in spark.read.parquet(f"{small}/word_lists.parquet")
             .where("list_name = 'stop_it'").select("term").collect()}
    want = dict.fromkeys(range(20), 0)
    for (content,) in spark.read.parquet(f"{small}/training_posts.parquet").select("content").collect():
        if content is None:
            continue
        for tok in re.split(r"[^A-Za-z0-9_]+", content.lower()):
            if tok and tok not in stops:
                h = murmur3_32(tok.encode())
                want[(h - (1 << 32) if h >= 1 << 31 else h) % 20] += 1
    assert got == want


def test_named_entities_brute_force(spark, small):
    got = sorted(tuple(r) for r in postindex.named_entities(spark, small).collect())
    gaz = {}
    for r in spark.read.parquet(f"{small}/word_lists.parquet").where("list_name = 'gazetteer'").collect():
        if r.term:
            gaz.setdefault(r.term, r.label)
    terms = sorted(gaz, key=len, reverse=True)
    posts = topics.P.decode_posts(spark.read.parquet(f"{small}/topic_records.parquet")).where("content IS NOT NULL")
    want = []

    def word_char(ch):
        return ch.isalpha() or ch.isdigit()
    for r in posts.select("partition", "offset", "content").collect():
        text, i = r.content, 0
        while i < len(text):
            hit = None
            if i == 0 or not word_char(text[i - 1]):
                for t in terms:
                    j = i + len(t)
                    if text.startswith(t, i) and (j == len(text) or not word_char(text[j])):
                        hit = t
                        break
            if hit:
                want.append((r.partition, r.offset, i, i + len(hit), hit, gaz[hit]))
                i += len(hit)
            else:
                i += 1
    assert got == sorted(want)


def test_kmeans_step_matches_numpy(spark, small):
    got = {r.centre: (r.n_points, np.array(r.vector)) for r in models.kmeans_step(spark, small).collect()}
    rows = spark.read.parquet(f"{small}/embeddings.parquet").orderBy("vec_id").collect()
    pts = np.array([r.embedding for r in rows if r.embedding is not None and all(x is not None for x in r.embedding)],
                   dtype=np.float64)
    centres = pts[:10]
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    idx = d.argmin(1)
    for c in range(10):
        members = pts[idx == c]
        want = members.mean(0) if len(members) else centres[c]
        assert got[c][0] == len(members)
        assert np.allclose(got[c][1], want, atol=1e-9)


def test_prime_factors_job(spark, small):
    rows = numbers.prime_factors(spark, small).collect()
    by_rec = {}
    for r in rows:
        by_rec.setdefault((r.partition, r.offset), []).append((r.pos, r.factor, r.number))
    for facs in by_rec.values():
        facs.sort()
        prod = 1
        for _, f, _ in facs:
            prod *= f
        assert prod == facs[0][2] and [f for _, f, _ in facs] == sorted(f for _, f, _ in facs)


def test_stream_restart_writes_nothing_twice(spark, small):
    out = work_dir(spark, "restart-test")
    first = numbers.prime_filter_stream(spark, small, out_dir=out).count()
    again = numbers.prime_filter_stream(spark, small, out_dir=out).count()
    assert first == again > 0


def test_upsert_replay_is_harmless(spark, small):
    out = work_dir(spark, "upsert-test")
    a = postindex.post_index_upsert(spark, small, out_dir=out)
    rows_a = sorted(tuple(r) for r in a.collect())
    b = postindex.post_index_upsert(spark, small, out_dir=out)
    assert sorted(tuple(r) for r in b.collect()) == rows_a
    assert a.count() == a.select("id").distinct().count()


def test_samples(spark, small):
    n = topics.post_sample_n(spark, small, n=25, seed=3)
    rows = sorted(tuple(r) for r in n.collect())
    assert len(rows) == 25 and len({(p, o) for p, o, _ in rows}) == 25
    assert rows == sorted(tuple(r) for r in topics.post_sample_n(spark, small, n=25, seed=3).collect())
    total = spark.read.parquet(f"{small}/topic_records.parquet").where("topic = 'posts'").count()
    k = topics.post_sample_fraction(spark, small, fraction=0.3, seed=5).count()
    assert abs(k - total * 0.3) <= 4 * (total * 0.3 * 0.7) ** 0.5 + 1


def _majority_shares(spark, data_dir):
    rows = models.eligible_training(spark, data_dir)
    return {r.split: r.share for r in rows.groupBy("split").agg(
        F.greatest(F.avg("positive"), 1 - F.avg("positive")).alias("share")).collect()}


def test_tfidf_holdout_beats_majority(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    shares = _majority_shares(spark, data_dir)
    tfidf = {r.split: r.accuracy for r in models.sentiment_tfidf_train(spark, data_dir).collect()}
    assert tfidf["holdout"] >= shares["holdout"]


def test_naive_bayes_follows_its_formula(spark, small):
    stops = set(models._stop_words(spark, small))
    rows = []
    for r in models.eligible_training(spark, small).collect():
        counts = np.zeros(20)
        for token in re.split(r"[^a-z0-9_]+", r.content.lower()):
            if token and token not in stops:
                h = murmur3_32(token.encode())
                counts[(h - (1 << 32) if h >= 1 << 31 else h) % 20] += 1
        rows.append((r.split, int(r.positive), counts))
    train = [(c, x) for split, c, x in rows if split == "train"]
    scores = []
    for label in (0, 1):
        total = sum((x for c, x in train if c == label), np.zeros(20))
        prior = (sum(c == label for c, _ in train) + 1) / (len(train) + 2)
        scores.append((np.log(prior), np.log((total + 1) / (total.sum() + 20))))
    want = {}
    for split, label, x in rows:
        guess = int(scores[1][0] + x @ scores[1][1] > scores[0][0] + x @ scores[0][1])
        want.setdefault(split, []).append(guess == label)
    got = {r.split: (r.n_rows, r.accuracy) for r in models.naive_bayes_sentiment(spark, small).collect()}
    assert got == {split: (len(hits), pytest.approx(np.mean(hits))) for split, hits in want.items()}


def test_saved_model_predicts_the_same(spark, small):
    from pyspark.ml import PipelineModel
    rows = models.eligible_training(spark, small)
    model = models.M.tfidf_logistic_pipeline().fit(rows)
    path = work_dir(spark, "model-test")
    model.write().save(path)
    a = sorted(r.prediction for r in model.transform(rows).collect())
    b = sorted(r.prediction for r in PipelineModel.load(path).transform(rows).collect())
    assert a == b


def test_sliding_rejects_long_slide(spark, small):
    with pytest.raises(ValueError):
        wordstreams.word_sliding_count(spark, small, size="5 seconds", slide="10 seconds")


def test_upper_pipe_full_mapping(spark, small):
    out = wordstreams.topic_upper_pipe(spark, small)
    assert out.count() == spark.read.parquet(f"{small}/topic_records.parquet").where("topic = 'lines'").count()
    assert spark.createDataFrame([("straße",)], "v string").select(F.upper("v")).first()[0] == "STRASSE"


def test_whole_files_of_a_large_source_stay_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "LINES_PER_FILE", 100, raising=False)
    lines = [(f"line {i}", "/var/log/a.log" if i % 10 else "/var/log/b.log") for i in range(3000)]
    spark.createDataFrame(lines, "line string, source_path string").write.parquet(f"{tmp_path}/access_lines.parquet")
    found = [r.content.splitlines() for r in files.scan_whole_files(spark, str(tmp_path)).collect()]
    assert max(map(len, found)) <= 100
    assert sorted(line for own in found for line in own) == sorted(line for line, _ in lines)
