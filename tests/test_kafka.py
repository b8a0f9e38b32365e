"""Choosing topic records: the options given to the broker's source, and the same choice on landed files."""

from __future__ import annotations

import json

import pytest

from eventide.sources.kafka import kafka_options, read_topics


def test_options_name_one_choice_and_the_offsets():
    options = kafka_options("a:9092,b:9092", assign=[("posts", 0), ("posts", 2), ("tweets", 1)],
                            start={"posts": {0: 5, 2: -2}}, end={"posts": {0: 9, 2: -1}})
    assert options["kafka.bootstrap.servers"] == "a:9092,b:9092"
    assert json.loads(options["assign"]) == {"posts": [0, 2], "tweets": [1]}
    assert json.loads(options["startingOffsets"]) == {"posts": {"0": 5, "2": -2}}
    assert json.loads(options["endingOffsets"]) == {"posts": {"0": 9, "2": -1}}
    assert kafka_options("a:9092", subscribe=["posts", "tweets"])["subscribe"] == "posts,tweets"
    assert kafka_options("a:9092", pattern="post.*")["subscribePattern"] == "post.*"
    for wrong in ({}, {"subscribe": ["posts"], "pattern": "post.*"}):
        with pytest.raises(ValueError):
            kafka_options("a:9092", **wrong)


@pytest.fixture
def landed(spark, tmp_path):
    # Records made up for the test: five offsets in each of two partitions of three topics.
    rows = [(None, b"x", topic, partition, offset, None, 0)
            for topic in ("posts", "tweets", "other") for partition in (0, 1) for offset in range(5)]
    path = str(tmp_path / "records")
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                "timestamp timestamp, timestampType int").write.parquet(path)
    return path


def _places(df):
    return sorted((r["topic"], r["partition"], r["offset"]) for r in df.collect())


def test_landed_records_are_chosen_alike(spark, landed):
    found = _places(read_topics(spark, landed=landed, pattern="posts|tweets",
                                start={"posts": {0: 3}}, end={"posts": {1: 1}}))
    expected = [("posts", 0, 3), ("posts", 0, 4), ("posts", 1, 0)]
    assert found == expected + [("tweets", p, o) for p in (0, 1) for o in range(5)]


def test_landed_records_as_a_stream(spark, landed, tmp_path):
    records = read_topics(spark, landed=landed, assign=[("posts", 1)], start={"posts": {1: 2}}, stream=True)
    assert records.isStreaming
    out = str(tmp_path / "out")
    query = (records.writeStream.trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "state"))
             .format("parquet").start(out))
    query.awaitTermination()
    assert _places(spark.read.schema(records.schema).parquet(out)) == [("posts", 1, o) for o in (2, 3, 4)]


def test_source_and_end_are_checked(spark, landed):
    with pytest.raises(ValueError):
        read_topics(spark, subscribe=["posts"])
    with pytest.raises(ValueError):
        read_topics(spark, landed=landed, subscribe=["posts"], end={"posts": {0: 1}}, stream=True)
