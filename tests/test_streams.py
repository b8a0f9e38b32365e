"""Stream behaviour on small inputs the tests build: batches, late rows, restarts, windows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from eventide.operators.lateness import drop_late
from eventide.session import work_dir
from eventide.streaming.changes import ChangeTable, added_table, pieces, running_table
from eventide.streaming.runner import append_files, for_each_row
from eventide.streaming.windows import sliding_counts, trailing_counts


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_restart_picks_up_only_new_files(spark):
    base = work_dir(spark, "restart")
    schema = "word string"
    _land(spark, f"{base}/in", [("a",), ("b",)], schema)
    def stream():
        return spark.readStream.schema(schema).parquet(f"{base}/in")
    append_files(stream(), f"{base}/out", f"{base}/cp")
    _land(spark, f"{base}/in", [("c",)], schema)
    append_files(stream(), f"{base}/out", f"{base}/cp")
    append_files(stream(), f"{base}/out", f"{base}/cp")
    assert sorted(r.word for r in spark.read.parquet(f"{base}/out").collect()) == ["a", "b", "c"]


def test_seeded_style_complete_counts_across_batches(spark):
    base = work_dir(spark, "complete")
    schema = "word string"
    _land(spark, f"{base}/in", [("hello",), ("spark",)], schema)
    counts = spark.readStream.schema(schema).parquet(f"{base}/in").groupBy("word").count()
    running_table(counts, ["word"], f"{base}/out", f"{base}/cp")
    _land(spark, f"{base}/in", [("hello",)], schema)
    counts = spark.readStream.schema(schema).parquet(f"{base}/in").groupBy("word").count()
    got = {r.word: r["count"] for r in running_table(counts, ["word"], f"{base}/out", f"{base}/cp").collect()}
    assert got == {"hello": 2, "spark": 1}


def test_late_rows_by_arrival_order(spark):
    t = dt.datetime(2024, 3, 1, 10, 0)
    rows = [(t, t, 1), (t + dt.timedelta(hours=3), t + dt.timedelta(minutes=1), 2),
            (t + dt.timedelta(minutes=10), t + dt.timedelta(minutes=2), 3),
            (t + dt.timedelta(hours=2, minutes=45), t + dt.timedelta(minutes=3), 4)]
    df = spark.createDataFrame(rows, "event_ts timestamp, received_at timestamp, value long")
    kept, dropped = drop_late(df, "event_ts", ["received_at", "value"], "30 minutes")
    assert sorted(r.value for r in kept.collect()) == [1, 2, 4]
    assert [r.value for r in dropped.collect()] == [3]


def test_window_edges(spark):
    t = dt.datetime(2024, 3, 1, 12, 7)
    df = spark.createDataFrame([(t, "w")], "ts timestamp, word string")
    s = sliding_counts(df, "ts", "word", "10 minutes", "5 minutes").orderBy("window_start").collect()
    assert [r.window_start for r in s] == [dt.datetime(2024, 3, 1, 12, 0), dt.datetime(2024, 3, 1, 12, 5)]
    edge = spark.createDataFrame([(dt.datetime(2024, 3, 1, 0, 0, 30), "w")], "ts timestamp, word string")
    ends = sorted(r.window_end for r in trailing_counts(edge, "ts", "word").collect())
    assert ends == [dt.datetime(2024, 3, 1, 0, 0, 30), dt.datetime(2024, 3, 1, 0, 0, 40),
                    dt.datetime(2024, 3, 1, 0, 0, 50)]


class _CountingWriter:
    """Counts processed rows into an accumulator."""

    def __init__(self, acc):
        self.acc = acc

    def open(self, partition_id, epoch_id):
        return True

    def process(self, row):
        self.acc.add(1)

    def close(self, error):
        pass


def test_foreach_row_sink_sees_every_row(spark):
    base = work_dir(spark, "foreach")
    _land(spark, f"{base}/in", [(i,) for i in range(25)], "n long")
    acc = spark.sparkContext.accumulator(0)
    for_each_row(spark.readStream.schema("n long").parquet(f"{base}/in"), _CountingWriter(acc), f"{base}/cp")
    assert acc.value == 25


def test_stream_equals_batch_for_column_expressions(spark):
    base = work_dir(spark, "same")
    schema = "line string"
    _land(spark, f"{base}/in", [("a b",), ("",), (None,)], schema)
    out = spark.readStream.schema(schema).parquet(f"{base}/in").select(F.upper("line").alias("u"))
    append_files(out, f"{base}/out", f"{base}/cp")
    assert sorted(str(r.u) for r in spark.read.parquet(f"{base}/out").collect()) == ["", "A B", "None"]


def test_stream_click_joins(spark):
    from eventide.streaming.joins import click_after_join, click_within_join
    base = work_dir(spark, "click-join")
    t = dt.datetime(2024, 3, 1, 12, 0, 0)
    imp_schema = "imp_ts timestamp, imp_value long, imp_user double, imp_ad double"
    click_schema = "click_ts timestamp, click_value long, click_user double, click_ad double"
    _land(spark, f"{base}/imps", [(t, 1, 7.0, 0.0), (t, 2, 8.0, 0.0)], imp_schema)
    _land(spark, f"{base}/clicks", [(t + dt.timedelta(seconds=10), 10, 7.0, 0.0),
                                    (t + dt.timedelta(seconds=11), 11, 7.0, 0.0),
                                    (t + dt.timedelta(hours=2), 12, 7.0, 0.0)], click_schema)
    imps = spark.readStream.schema(imp_schema).parquet(f"{base}/imps")
    clicks = spark.readStream.schema(click_schema).parquet(f"{base}/clicks")
    append_files(click_after_join(imps, clicks), f"{base}/after", f"{base}/cp_after")
    got = sorted(r.click_value for r in spark.read.parquet(f"{base}/after").collect())
    assert got == [11, 12]
    imps = spark.readStream.schema(imp_schema).parquet(f"{base}/imps")
    clicks = spark.readStream.schema(click_schema).parquet(f"{base}/clicks")
    append_files(click_within_join(imps, clicks, how="inner"), f"{base}/within", f"{base}/cp_within")
    got = sorted(r.click_value for r in spark.read.parquet(f"{base}/within").collect())
    assert got == [10, 11]


def test_pairs_of_a_busy_user_spread_over_tasks(spark):
    from eventide.streaming.joins import click_after_join
    t = dt.datetime(2024, 3, 1, 12, 0, 0)
    at = lambda n: t + dt.timedelta(seconds=n)
    imps = [(at(i), i, 7.0, 0.0) for i in range(300)] + [(t, 900, 8.0, -0.0), (t, 901, None, 0.0)]
    clicks = [(at(3 * i), i, 7.0, 0.0) for i in range(100)] + [(at(60), 900, 8.0, 0.0), (at(60), 901, None, 0.0)]
    columns = lambda side: f"{side}_ts timestamp, {side}_value long, {side}_user double, {side}_ad double"
    joined = click_after_join(spark.createDataFrame(imps, columns("imp")), spark.createDataFrame(clicks, columns("click")),
                              delay=None, block=20)
    got = joined.select("imp_value", "click_value", F.spark_partition_id().alias("task")).collect()
    want = [(i[1], c[1]) for i in imps for c in clicks if i[2] is not None and i[2:] == c[2:] and (c[0] - i[0]).total_seconds() > 10]
    assert sorted((r.imp_value, r.click_value) for r in got) == sorted(want)
    tasks = [r.task for r in got]
    assert max(map(tasks.count, set(tasks))) < len(got) / 3


def test_pieces_cover_all_batches_and_stay_few():
    for n in range(1, 1200):
        held = pieces(n)
        assert sum(size for _, size in held) == n and held[-1][0] == n and len(held) <= 28
        assert all(end == sum(size for _, size in held[:i + 1]) for i, (end, _) in enumerate(held))


def test_a_batch_writes_only_what_it_changed(spark):
    table = ChangeTable(work_dir(spark, "changes"), ["k"])
    want = {}
    for batch in range(23):
        rows = [(k, batch * 100 + k) for k in ([None, *range(50)] if batch == 0 else [batch % 7, 60 + batch]) if k is not None]
        rows += [(None, batch)]
        want.update(dict(rows))
        for _ in range(2 if batch in (9, 14) else 1):
            table.write(spark.createDataFrame(rows, "k long, v long"), batch)
        if batch == 12:
            assert spark.read.parquet(f"{table.path}/13-1").count() == 3
    assert {r.k: r.v for r in table.read(spark).collect()} == want
    assert ChangeTable(work_dir(spark, "changes"), ["k"]).read(spark) is None


def test_added_counts_keep_no_state(spark):
    base = work_dir(spark, "added")
    schema = "word string"
    count = lambda rows: rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    want = {}
    for batch in range(12):
        words = ["a", "b", None, str(batch % 5)][batch % 3:]
        for word in words:
            want[word] = want.get(word, 0) + 1
        _land(spark, f"{base}/in", [(w,) for w in words], schema)
        got = added_table(spark.readStream.schema(schema).parquet(f"{base}/in"), count, ["word"], f"{base}/out", f"{base}/cp")
    assert {r.word: r.n for r in got.collect()} == want
    assert not os.path.exists(f"{base}/cp/state") or not os.listdir(f"{base}/cp/state")
