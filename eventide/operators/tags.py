"""Forwarded records: tag patterns, routing and container log parsing."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.jsonx import is_json_object

# Routing rules in order: tag pattern, destination.
DEFAULT_ROUTES = (("docker.**", "containers"), ("app.web.*", "web"), ("mastodon.*", "posts"), ("**", "other"))


def glob_regex(pattern: str) -> str:
    """Regex for a dotted tag pattern, matched against '.' + tag.

    Parts split at '.'; '*' matches exactly one part, '**' zero or more parts,
    any other part matches itself exactly (case-sensitive).
    """
    out = []
    for part in pattern.split("."):
        if part == "**":
            out.append(r"(?:\.[^.]*)*")
        elif part == "*":
            out.append(r"\.[^.]*")
        else:
            out.append(r"\." + re.escape(part))
    return "^" + "".join(out) + r"(?![\s\S])"


def tag_matches(tag: Column, pattern: str) -> Column:
    return F.concat(F.lit("."), tag).rlike(glob_regex(pattern))


def route_by_tag(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_ROUTES, tag: str = "tag") -> DataFrame:
    """Add ``route``: the destination of the first matching rule, null when none matches."""
    route = F.lit(None).cast("string")
    for pattern, dest in reversed(list(rules)):
        route = F.when(tag_matches(F.col(tag), pattern), F.lit(dest)).otherwise(route)
    return df.withColumn("route", route)


RECORD_SCHEMA = "container_name string, source string, log string"
LOG_SCHEMA = "level string, msg string, latency_ms string, path string"


def parse_container_logs(df: DataFrame, pattern: str = "docker.**") -> DataFrame:
    """Container records whose tag matches, with the JSON held in ``log`` unpacked.

    ``parsed`` is true when ``log`` is text holding a JSON object; level, msg,
    path and latency_ms come from it, otherwise they are null.
    """
    rows = df.where(tag_matches(F.col("tag"), pattern))
    rec = F.from_json("record", RECORD_SCHEMA)
    out = rows.select("tag", "time", rec.alias("r"))
    parsed = is_json_object(F.col("r.log"))
    inner = F.when(parsed, F.from_json("r.log", LOG_SCHEMA))
    out = out.select("tag", "time", F.col("r.container_name").alias("container_name"),
                     F.col("r.source").alias("source"), F.col("r.log").alias("log"), parsed.alias("parsed"),
                     inner.alias("j"))
    return out.select("tag", "time", "container_name", "source", "log", "parsed",
                      F.col("j.level").alias("level"), F.col("j.msg").alias("msg"),
                      F.col("j.latency_ms").try_cast("bigint").alias("latency_ms"), F.col("j.path").alias("path"))


def co_occurring(df: DataFrame, key: str, ts: str, kind: str, kinds: Sequence[str], size: str) -> DataFrame:
    """Keys and tumbling windows in which every listed kind occurs, in any order.

    One count per kind per window (partial aggregates before the shuffle), no
    collected sets; ``n_records`` counts every row of the key in the window.
    """
    aggs = [F.count_if(F.col(kind) == k).alias(f"__k{i}") for i, k in enumerate(kinds)]
    g = df.groupBy(key, F.window(ts, size).alias("w")).agg(F.count(F.lit(1)).alias("n_records"), *aggs)
    cond = F.lit(True)
    for i in range(len(kinds)):
        cond = cond & (F.col(f"__k{i}") > 0)
    return g.where(cond).select(key, F.col("w.start").alias("window_start"), "n_records")
