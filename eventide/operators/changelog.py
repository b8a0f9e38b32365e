"""Changelog topics folded into tables, and tables published back as changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.functions.jsonx import utf8

def latest_per_key(records: DataFrame) -> DataFrame:
    """Per non-null key, the record with the latest (timestamp, partition, offset).

    Deletes (null values) are kept here so later records can still be ordered
    against them; :func:`live_rows` drops them. One ``max_by`` per key.
    """
    rec = records.where(F.col("key").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    kept = rec.groupBy("key").agg(F.max_by(F.struct("value", "timestamp", "partition", "offset"), order).alias("r"))
    return kept.select("key", "r.*")


def live_rows(state: DataFrame) -> DataFrame:
    """Rows of a folded changelog whose latest value is not a delete."""
    return state.where(F.col("value").isNotNull())


PROFILE_SCHEMA = "display_name string, followers bigint"


def profile_table(state: DataFrame) -> DataFrame:
    """Current profiles: account, raw value text and the parsed display name and followers."""
    live = live_rows(state)
    text = utf8("value")
    parsed = F.from_json(text, PROFILE_SCHEMA)
    return live.select(utf8("key").alias("account"), text.alias("value_text"),
                       parsed["display_name"].alias("display_name"), parsed["followers"].alias("followers"))
