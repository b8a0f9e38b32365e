"""Timestamp parsing for the post, tweet and log formats."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ISO 8601 instant: date, 'T', time, optional fraction, then 'Z' or a +hh:mm offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
# Day-first access-log time with a numeric zone, as in [01/Mar/2024:00:19:21 +0000].
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# Tweet creation time without the weekday prefix ("Tue " is dropped before parsing).
TWEET_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(c) -> Column:
    """An ISO 8601 instant with its offset applied; null when absent or malformed."""
    col = _col(c)
    return F.when(col.rlike(ISO_INSTANT), F.try_to_timestamp(col))


def parse_tweet_time(created_at, timestamp_ms=None) -> Column:
    """'EEE MMM dd HH:mm:ss Z yyyy' text, else epoch milliseconds, else null."""
    text = _col(created_at)
    parsed = F.when(text.rlike(r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}\z"),
                    F.try_to_timestamp(F.substring(text, 5, 1 << 20), F.lit(TWEET_TIME_FORMAT)))
    if timestamp_ms is None:
        return parsed
    millis = _col(timestamp_ms).try_cast("bigint")
    return F.coalesce(parsed, F.timestamp_millis(millis))
