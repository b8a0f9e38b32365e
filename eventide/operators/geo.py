"""Address-to-place enrichment as an equi-join plus a range test."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.functions.numbers import ipv4_to_long

PLACE_COLUMNS = ["country_code", "country", "city", "lat", "lon"]
# Bits kept in the join key: blocks are cut into /16 prefixes.
PREFIX_SHIFT = 16


def prefix_blocks(blocks: DataFrame) -> DataFrame:
    """One row per block and /16 prefix it touches, so lookups become equi-joins."""
    return blocks.select(
        F.explode(F.sequence(F.shiftright("first_ip", PREFIX_SHIFT), F.shiftright("last_ip", PREFIX_SHIFT))).alias("__prefix"),
        "first_ip", "last_ip", *PLACE_COLUMNS)


def geoip_enrich(df: DataFrame, address: str, blocks: DataFrame) -> DataFrame:
    """Add the place of each row's IPv4 address; misses (IPv6, malformed, gaps) get nulls.

    A pure range join would be a nested loop. Instead both sides carry the
    address's /16 prefix: the join is an equi-join on the prefix with a
    ``between`` test, each block split across the prefixes it covers. Blocks are
    disjoint, so an address meets at most one block and the row count is kept.
    Spark broadcasts a block table below its byte threshold; a larger one is
    joined by shuffle, where adaptive execution splits a hot prefix.
    """
    num = "__ipnum"
    left = df.withColumn(num, ipv4_to_long(F.col(address))).withColumn(
        "__prefix", F.shiftright(F.col(num), PREFIX_SHIFT))
    right = prefix_blocks(blocks)
    cond = ((left["__prefix"] == right["__prefix"]) & (left[num] >= right["first_ip"]) & (left[num] <= right["last_ip"]))
    joined = left.join(right, cond, "left")
    return joined.select(*[left[c] for c in df.columns], *[right[c] for c in PLACE_COLUMNS])
