"""Posts and tweets: names in texts, tolerant search, the live feed, archives, documents and the choice of a model."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from eventide.operators.entities import find_terms
from eventide.operators.search import fuzzy_matches
from eventide.plans import models, postindex, topics
from eventide.sources.topics import RECORD_COLUMNS


def plain_terms(text: str, terms: dict) -> list[tuple]:
    found, i = [], 0
    letter = lambda k: 0 <= k < len(text) and (text[k].isalpha() or text[k].isdigit())
    while i < len(text):
        fits = [t for t in terms if text.startswith(t, i) and not letter(i - 1) and not letter(i + len(t))]
        term = max(fits, key=len, default=None)
        if term:
            found.append((i, i + len(term), term, terms[term]))
        i += len(term) if term else 1
    return found


def test_terms_in_odd_texts(spark):
    draw = random.Random(4)
    terms = {"Ann": "PER", "Ann Lee": "PER", "Ann Lee-Moor": None, "Lee": "PER", "C++": "MISC", "#go": "MISC", "São Rio": "LOC", " pad": "MISC",
             "Rio": "LOC", "🙂": "MISC", "a\\E.b": "MISC", "x\u0001y": "MISC", "d'Ann": "PER", "$1": "MISC"}
    bits = [*terms, " ", " ", "\u0001", "\u0002", "\n", "ann", "Anna", "ß", "-", "🙂🙂", "."]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 12))) for _ in range(400)] + ["", " ", None, "Ann " * 3000]
    table = spark.createDataFrame(list(enumerate(texts)), "no int, text string")
    words = spark.createDataFrame([*terms.items(), ("Ann", "ZZZ"), ("", "PER"), (" ", "PER"), (None, "PER")], "term string, label string")
    got = {tuple(r) for r in find_terms(table, ["no"], "text", words).collect()}
    want = {(i, *hit) for i, text in enumerate(texts) for hit in plain_terms(text or "", terms)}
    assert got == want and len(want) > 3500


def test_close_words_equal_plain_distances(spark):
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]
    draw = random.Random(2)
    words = {"".join(draw.choices("abcé", k=draw.randint(1, 8))) for _ in range(3000)}
    docs = spark.createDataFrame([(w, f"{w} {w.upper()}, zzzzzzzzz") for w in words] + [("none", None)], "id string, content string")
    for term, edits in (("abcab", 2), ("ab", 2), ("Écabba", 1), ("a", 0)):
        got = {(r.id, tuple(r.matched)) for r in fuzzy_matches(docs, "id", "content", term, edits).collect()}
        assert got == {(w, (w,)) for w in words if distance(w, term.lower()) <= edits}


def test_feed_posts_do_not_depend_on_the_order_of_loading(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/feed_lines.parquet")
    parts = [lines.where(F.col("capture_id") % 3 == i) for i in range(3)]
    results = []
    for name, order in (("a", [0, 1, 2]), ("b", [2, 0, 1, 0])):
        for i in order:
            parts[i].write.mode("overwrite").parquet(f"{tmp_path}/{name}/feed_lines.parquet")
            live = postindex.feed_live_posts(spark, f"{tmp_path}/{name}", out_dir=f"{tmp_path}/out-{name}")
        results.append(sorted(map(str, live.collect())))
    assert results[0] == results[1] == sorted(map(str, postindex.feed_live_posts(spark, f"{data_root}/sf0.001").collect()))


def test_archive_stores_a_record_once(spark, data_root, tmp_path):
    source = spark.read.parquet(f"{data_root}/sf0.001/topic_records.parquet")
    folder, out = f"{tmp_path}/in", f"{tmp_path}/out"
    early = source.where(F.col("offset") < 40)
    early.write.parquet(f"{folder}/topic_records.parquet")
    assert topics.topic_archive(spark, folder, out_dir=out).count() == early.count()
    source.where(F.col("offset") >= 30).write.mode("append").parquet(f"{folder}/topic_records.parquet")
    for _ in range(2):
        stored = topics.topic_archive(spark, folder, out_dir=out)
    assert stored.count() == source.count() and stored.select(*RECORD_COLUMNS).exceptAll(source.select(*RECORD_COLUMNS)).isEmpty()
    # A replay starts from the first record again, with a checkpoint of its own.
    for batch in (source, source.where("topic = 'posts'")):
        topics.archive_records(batch, f"{out}/records")
    assert topics.read_archive(spark, f"{out}/records").count() == source.count()
    chosen = topics.topic_archive(spark, folder, subscribe=["posts"])
    assert {r.topic for r in chosen.select("topic").distinct().collect()} == {"posts"}


def test_each_tweet_is_created_once(spark, data_root, tmp_path):
    small, out = f"{data_root}/sf0.001", f"{tmp_path}/out"
    created = [sorted(map(str, models.tweet_scored_documents(spark, small, out_dir=out).collect())) for _ in range(2)]
    tweets = models.decode_tweets(spark.read.parquet(f"{small}/topic_records.parquet")).where("id_str is not null")
    want = tweets.groupBy("id_str").agg(F.min_by("text", F.struct("timestamp", "partition", "offset")).alias("text"))
    got = models.tweet_scored_documents(spark, small, out_dir=out)
    assert created[0] == created[1]
    assert sorted((r.doc_id, str(r.tweet)) for r in got.collect()) == sorted((r.id_str, str(r.text)) for r in want.collect())
    assert got.where("tweet is not null and prediction not in (0.0, 1.0)").isEmpty()
    assert spark.read.json(f"{out}/report").first().n_refused == tweets.count() - want.count() > 0
    model = PipelineModel.load(f"{out}/model")
    batch = model.transform(got.where("tweet is not null").select("doc_id", F.col("tweet").alias("content"), F.col("prediction").alias("given")))
    assert batch.where("given != prediction").isEmpty()


class FailingWriter:
    """Notes each call in a folder and fails on the third document."""

    def __init__(self, folder: str) -> None:
        self.folder, self.n = folder, 0

    def note(self, what: str) -> None:
        with open(f"{self.folder}/calls", "a") as out:
            out.write(what + "\n")

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.note("open")
        return True

    def process(self, document) -> None:
        self.n += 1
        if self.n == 3:
            raise ValueError("the store is full")

    def close(self, error) -> None:
        self.note(f"close {error}")


def test_a_writer_is_closed_after_an_error(spark, data_root, tmp_path):
    with pytest.raises(Exception, match="the store is full"):
        models.tweet_scored_documents(spark, f"{data_root}/sf0.001", FailingWriter(str(tmp_path)), out_dir=f"{tmp_path}/out")
    calls = (tmp_path / "calls").read_text().splitlines()
    assert calls.count("open") == len(calls) / 2 and "close the store is full" in calls


def test_best_sentiment_model_is_saved(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    rows = {r.model: r for r in models.sentiment_model_choice(spark, folder, model_dir=f"{tmp_path}/model").collect()}
    assert list(rows) == ["tfidf", "tfidf_stop", "word_vectors", "naive_bayes"] and sum(r.chosen for r in rows.values()) == 1
    best = next(r for r in rows.values() if r.chosen)
    assert best.accuracy == max(r.accuracy for r in rows.values())
    held = models.eligible_training(spark, folder).where("split = 'holdout'")
    scored = PipelineModel.load(f"{tmp_path}/model").transform(held)
    assert scored.agg(models.M.accuracy(scored, "positive")).first()[0] == pytest.approx(best.accuracy)
    bayes = {r.split: r.accuracy for r in models.naive_bayes_sentiment(spark, folder).collect()}
    assert rows["naive_bayes"].accuracy == pytest.approx(bayes["holdout"]) and rows["tfidf"].n_rows == held.count()
