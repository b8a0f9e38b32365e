"""Jobs whose results follow from laws or a plain recomputation rather than from one SQL statement."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from eventide.operators import ml as M
from eventide.operators.posts import decode_posts
from eventide.plans import core, files, models, postindex


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_streamed_predictions_equal_the_model_in_batch(spark, small, tmp_path):
    got = models.social_sentiment_stream(spark, small, out_dir=str(tmp_path))
    model = M.tfidf_logistic_pipeline().fit(models.eligible_training(spark, small))
    records = _table(spark, small, "topic_records").where("topic = 'posts' AND value IS NOT NULL")
    posts = decode_posts(records, objects_only=False).select("id", F.col("created_ts").alias("created_at"), "content")
    scored = model.transform(posts.where("content IS NOT NULL")).select("id", "created_at", "content", "prediction")
    want = Counter(map(tuple, scored.collect())) + Counter(
        (r.id, r.created_at, None, None) for r in posts.where("content IS NULL").collect())
    assert Counter(map(tuple, got.collect())) == want
    # A second start goes on from the checkpoint and finds nothing new.
    assert models.social_sentiment_stream(spark, small, out_dir=str(tmp_path)).count() == sum(want.values())


def test_feed_posts_are_counted_by_hour_and_prediction(spark, small):
    got = models.feed_sentiment_hourly(spark, small).collect()
    posts = [json.loads(r.payload) for r in postindex.feed_capture_extract(spark, small).collect()]
    hours = Counter((p["created_at"])[:13] for p in posts if p.get("created_at"))
    counted = Counter()
    for r in got:
        counted[r.hour.strftime("%Y-%m-%dT%H")] += r.n_posts
        assert r.prediction in (0.0, 1.0, None)
    assert counted == hours


def test_logistic_coefficients_explain_the_reported_accuracy(spark, small):
    got = {r.name: r.value for r in models.logistic_regression(spark, small).collect()}
    flags = ["subjective", "negative", "ironic", "lpositive", "lnegative", "top"]
    rows = _table(spark, small, "training_posts").select("positive", *flags).dropna().where("positive IN (0, 1)").collect()
    x, y = np.array([r[1:] for r in rows], float), np.array([r[0] for r in rows])
    said = x @ [got[f] for f in flags] + got["intercept"] > 0
    assert np.isclose(got["train_accuracy"], (said == y).mean())
    assert got["train_accuracy"] >= max(y.mean(), 1 - y.mean()) - 0.01


def test_solver_agrees_with_the_closed_form(spark, small):
    solved, exact = models.regression_training_report(spark, small).first(), models.linear_regression_fit(spark, small).first()
    for name in ("slope", "intercept", "rmse", "r2"):
        assert np.isclose(solved[name], exact[name], rtol=1e-3), name
    assert solved.iterations >= 1 and solved.objective_history == sorted(solved.objective_history, reverse=True)


def test_word_vectors_cover_every_post_with_content(spark, small):
    rows = models.word2vec_vectors(spark, small, size=12).collect()
    assert Counter(r.id for r in rows) == Counter(
        r.id for r in _table(spark, small, "training_posts").where("content IS NOT NULL").collect())
    vectors = np.array([r.vector for r in rows])
    assert vectors.shape[1] == 12 and np.isfinite(vectors).all() and vectors.any()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_json_rows_read_back_unchanged(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = Counter((r.key, json.dumps(json.loads(r.value), sort_keys=True)) for r in files.encode_json(spark, folder).collect())
    assert got == Counter((r.id, json.dumps(r.asDict(), sort_keys=True)) for r in _table(spark, folder, "training_posts").collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_vectors_read_back_from_libsvm(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = sorted([float(r.label), *map(float, r.embedding)] for r in _table(spark, folder, "embeddings").collect()
                  if r.label is not None and r.embedding is not None and None not in r.embedding)
    got = sorted([r.label, *r.features] for r in files.scan_libsvm(spark, folder).collect())
    assert np.array_equal(np.array(got), np.array(want))


def test_types_are_inferred_from_csv(spark, small):
    types = {r.column: r.type for r in files.scan_csv_infer(spark, small).collect()}
    assert {types[c] for c in ("account_number", "balance", "age")} <= {"int", "bigint"}
    assert {types[c] for c in ("firstname", "address", "email", "state")} == {"string"}


def test_buckets_are_repeatable_and_light_at_both_ends(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = core.random_bucket(spark, folder, n=4).collect()
    assert sorted(rows, key=str) == sorted(core.random_bucket(spark, folder, n=4).collect(), key=str)
    share = np.bincount([int(r.bucket) for r in rows], minlength=5) / len(rows)
    assert np.allclose(share, [1 / 8, 1 / 4, 1 / 4, 1 / 4, 1 / 8], atol=0.04)


def test_stop_words_leave_and_the_rest_keeps_its_order(spark, small):
    stops = set(StopWordsRemover.loadDefaultStopWords("italian"))
    want = Counter((r.id, tuple(t for t in r.tokens if t not in stops)) for r in models.tokenize_regex(spark, small).collect())
    got = Counter((r.id, tuple(r.tokens)) for r in models.remove_stop_words(spark, small).collect())
    assert got == want and any(len(t) > len(set(t)) for _, t in got)
