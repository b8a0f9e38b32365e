"""Rules at the edges: what counts as JSON, as a whole match, as a bucket, and as a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.functions.jsonx import is_json_object
from eventide.operators.accesslog import parse_access_log
from eventide.operators.feed import extract_feed
from eventide.operators.relational import histogram_even
from eventide.plans import ads, tagged, topics


def test_only_a_whole_object_is_one(spark):
    # Broken JSON made up for the test.
    texts = ['{"a":1}', ' {"a":{"b":[1,2]}} ', '{}', '{"a":1} x', '{"a":1}}', "{'a':1}", "[1]", "3", "", '{"a":1},{"b":2}', None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.ok for r in df.select("i", is_json_object("t").alias("ok")).orderBy("i").collect()]
    assert got == [True] * 3 + [False] * 8


def test_feed_lines_lose_all_white_space(spark):
    lines = spark.createDataFrame([(1, 0, "event: update\r"), (1, 1, '\tdata: {"id":"7"}\r'), (1, 2, "\r")],
                                  "capture_id long, line_no int, line string")
    row = extract_feed(lines).first()
    assert (row.event_type, row.payload, row.kept) == ("update", '{"id":"7"}', True)


def test_line_break_at_the_end_is_no_whole_match(spark):
    line = '10.0.0.1 - - [05/Mar/2024:12:00:00 +0000] "GET / HTTP/1.1" 200 5'
    lines = spark.createDataFrame([(e, "h", "/var/log/httpd/access_log", line + e) for e in ("", "\n", "\r", "\r\n")],
                                  "e string, shipper_host string, source_path string, line string").withColumn("read_at", F.current_timestamp())
    assert [r.ok for r in parse_access_log(lines).orderBy(F.length("line")).collect()].count(True) == 1


def test_values_on_an_edge_fall_in_the_bucket_it_opens(spark):
    values = [i / 10 for i in range(11)]
    rows = histogram_even(spark.createDataFrame([(v,) for v in values], "v double"), "v", 10).orderBy("bucket").collect()
    for r in rows:
        assert r.n == sum(r.lower <= v < r.upper or (r.bucket == 9 and v == 1.0) for v in values)


def test_one_way_of_selecting_topics(spark, data_root):
    with pytest.raises(ValueError):
        topics.topic_regex_select(spark, f"{data_root}/sf0.001", subscribe=["posts"], pattern="tweets")


def test_relay_keeps_every_batch_and_restarts(spark, data_root, tmp_path, monkeypatch):
    source = spark.read.parquet(f"{data_root}/sf0.001/tagged_records.parquet")
    source.repartition(3).write.parquet(f"{tmp_path}/in/tagged_records.parquet")
    one_file = tagged.stream_table
    monkeypatch.setattr(tagged, "stream_table", lambda s, d, name: one_file(s, d, name, 1))
    for _ in range(2):
        got = tagged.tagged_table_relay(spark, f"{tmp_path}/in", out_dir=f"{tmp_path}/out")
        assert got.count() == source.count() and got.select("batch_id").distinct().count() == 3
        assert got.drop("batch_id").exceptAll(source.select("tag", "time", "record")).isEmpty()


@pytest.fixture
def cut_events(spark, data_root, tmp_path, monkeypatch):
    """Lands the ad events in arrival order, one part after the other, each of which is one batch."""
    events = spark.read.parquet(f"{data_root}/sf0.001/ad_events.parquet").toPandas().sort_values(["received_at", "value"])
    one_file = ads.stream_table
    monkeypatch.setattr(ads, "stream_table", lambda s, d, name: one_file(s, d, name, 1))

    def land(part: int, parts: int) -> str:
        own = events.iloc[len(events) * part // parts:len(events) * (part + 1) // parts]
        spark.createDataFrame(own, ads.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/ad_events.parquet")
        return f"{tmp_path}/in"
    return land


def test_click_join_goes_on_with_new_rows(spark, data_root, tmp_path, cut_events):
    pairs = []
    for part in range(3):
        folder = cut_events(part, 3)
        pairs.append(ads.ad_click_join(spark, folder, out_dir=f"{tmp_path}/out").collect())
    again = ads.ad_click_join(spark, folder, out_dir=f"{tmp_path}/out").collect()
    whole = ads.ad_click_join(spark, f"{data_root}/sf0.001").collect()
    assert 0 < len(pairs[0]) < len(pairs[2]) == len(again)
    assert sorted(map(str, again)) == sorted(map(str, whole))


def test_hourly_count_does_not_depend_on_the_batches(spark, data_root, tmp_path, cut_events):
    for part in range(5):
        folder = cut_events(part, 5)
        if part in (1, 4):
            got = ads.ad_hourly_late_count(spark, folder, out_dir=f"{tmp_path}/out").collect()
    whole = ads.ad_hourly_late_count(spark, f"{data_root}/sf0.001").collect()
    assert whole and sorted(map(str, got)) == sorted(map(str, whole))
    assert ads.ad_late_report(spark, folder).first() == ads.ad_late_report(spark, f"{data_root}/sf0.001").first()
