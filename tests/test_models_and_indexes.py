"""Clustering, thresholds, CSV reading and the stored account index on small rows built here."""

from __future__ import annotations

import numpy as np
import pytest

from eventide.operators.clusters import nearest, new_means
from eventide.operators.ml import threshold_report
from eventide.plans import accounts, models, tagged
from eventide.session import ship_code
from eventide.sources.files import read_csv_header


def _save_vectors(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_nearest_prefers_the_lowest_index_on_ties():
    centres = np.array([[0.0, 0.0], [2.0, 0.0], [0.0, 0.0]])
    assert nearest(np.array([[1.0, 5.0], [0.0, 0.0], [3.0, 0.0]]), centres).tolist() == [0, 0, 1]


def test_new_means_equal_brute_force_and_keep_empty_centres(spark):
    ship_code(spark)
    draw = np.random.default_rng(1)
    points = draw.normal(size=(300, 3))
    centres = np.vstack([points[:4], [[99.0, 99.0, 99.0]]])
    df = spark.createDataFrame([(p.tolist(),) for p in points], "vec array<double>").repartition(5)
    got = {r.centre: r for r in new_means(df, "vec", centres).collect()}
    index = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
    for i in range(4):
        assert got[i].n_points == (index == i).sum()
        assert np.allclose(got[i].vector, points[index == i].mean(0))
    assert (got[4].n_points, got[4].vector) == (0, [99.0, 99.0, 99.0])


def test_vectors_of_another_length_are_refused(spark):
    ship_code(spark)
    df = spark.createDataFrame([([1.0, 2.0],), ([1.0],), ([1.0, 2.0, 3.0],)], "vec array<double>").coalesce(1)
    with pytest.raises(Exception, match="2 components"):
        new_means(df, "vec", np.zeros((1, 2))).collect()


def test_clusters_settle_and_leave_odd_vectors_out(spark, tmp_path):
    draw = np.random.default_rng(2)
    rows = [(i, (draw.normal(size=4) * 0.1 + 10 * (i % 3)).tolist(), 0) for i in range(90)]
    odd = [(90, None, 0), (91, [1.0, None, 1.0, 1.0], 0), (92, [float("nan")] * 4, 0), (93, [float("inf")] * 4, 0)]
    folder = _save_vectors(spark, tmp_path, rows + odd + rows[:2])
    got = models.kmeans_clusters(spark, folder, k=3).collect()
    assert sorted(r.vec_id for r in got) == sorted([*range(90), 0, 1])
    points = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows}
    clusters = {r.vec_id: r.cluster for r in got}
    used = sorted(set(clusters.values()))
    means = [np.mean([points[r.vec_id] for r in got if r.cluster == c], 0) for c in used]
    for i, cluster in clusters.items():
        away = [((points[i] - m) ** 2).sum() for m in means]
        assert away[used.index(cluster)] <= min(away) + 1e-6


def test_no_vectors_give_no_clusters(spark, tmp_path):
    folder = _save_vectors(spark, tmp_path, [(1, None, 0)])
    assert models.kmeans_clusters(spark, folder).collect() == []
    assert models.kmeans_step(spark, folder).collect() == []


@pytest.mark.parametrize("blocks", [1, 3, 64])
def test_threshold_report_equals_brute_force(spark, blocks):
    draw = np.random.default_rng(3)
    rows = [(int(draw.random() < s / 20), float(s)) for s in draw.integers(0, 20, 400)]
    got = threshold_report(spark.createDataFrame(rows, "label int, score double"), "label", "score", blocks).first()
    label, score = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])

    def f1(t):
        hit = ((score >= t) & (label == 1)).sum()
        return 2 * hit / ((score >= t).sum() + label.sum())
    best = max(sorted(set(score)), key=lambda t: (f1(t), t))
    assert got.best_threshold == best and np.isclose(got.best_f1, f1(best))
    assert np.isclose(got.accuracy, ((score >= best) == (label == 1)).mean())
    ahead = score[label == 1][:, None] - score[label == 0]
    assert np.isclose(got.auc, ((ahead > 0) + 0.5 * (ahead == 0)).mean())


def test_csv_without_line_breaks_is_split_over_tasks(spark, tmp_path):
    spark.range(20000).selectExpr("id", "repeat('x', 20) AS pad").coalesce(1).write.option("header", "true").csv(f"{tmp_path}/csv")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        parts = {b: read_csv_header(spark, f"{tmp_path}/csv", line_breaks=b) for b in (True, False)}
        assert parts[True].count() == parts[False].count() == 20000
        assert parts[True].selectExpr("spark_partition_id() p").distinct().count() == 1
        assert parts[False].selectExpr("spark_partition_id() p").distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_account_jobs_read_a_stored_index(spark, data_root, tmp_path):
    folder, index = f"{data_root}/sf0.001", f"{tmp_path}/index"
    accounts.account_bulk_load(spark, folder, index)
    for job in (accounts.account_get, accounts.account_search_sorted, accounts.account_state_avg_balance, accounts.account_pii_mask):
        # The bulk files are not read again: a folder without them will do.
        stored = job(spark, f"{tmp_path}/nothing", index_dir=index).collect()
        assert stored and sorted(map(str, stored)) == sorted(map(str, job(spark, folder).collect()))
    with pytest.raises(Exception, match="already exists"):
        accounts.account_bulk_load(spark, folder, index)


def test_routes_never_replace_a_folder_in_use(spark, data_root, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(Exception, match="already exists"):
        tagged.tag_routing(spark, f"{data_root}/sf0.001", out_dir=str(tmp_path))
    assert (tmp_path / "kept.txt").read_text() == "kept"
