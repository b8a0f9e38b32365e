"""Web-server access logs: parsing by source format, envelopes, pattern extraction."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.times import LOG_TIME_FORMAT

# Log formats by the file they are shipped from.
FORMAT_BY_SOURCE = {
    "/var/log/nginx/access.log": "combined",
    "/var/log/httpd/access_log": "common",
    "/var/log/httpd/combinedio_log": "combinedio",
}

# A double-quoted field: it ends at the first quote not preceded by a backslash. Written
# unrolled (plain runs, then a run of backslashes with the character it protects) and
# possessive, so matching never backtracks into the field.
_QUOTED = r'"([^"\\]*+(?:\\++[^\\][^"\\]*+)*+)"'
_COMMON = (r'^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
           + _QUOTED + r' (\d{3}) (\d+|-)')
# Whole-line patterns per format; groups: client ident user time request status bytes
# [referer agent [bytes_in bytes_out]].
PATTERNS = {
    "common": _COMMON + r"\z",
    "combined": _COMMON + " " + _QUOTED + " " + _QUOTED + r"\z",
    "combinedio": _COMMON + " " + _QUOTED + " " + _QUOTED + r" (\d+) (\d+)\z",
}

PARSED_FIELDS = ["client", "ident", "user", "ts", "method", "path", "protocol", "status", "bytes",
                 "referer", "agent", "bytes_in", "bytes_out"]


# Groups per format: client ident user time request status bytes [referer agent [in out]].
GROUP_COUNT = {"common": 7, "combined": 9, "combinedio": 11}
# Control characters used to carry a match's groups in one string: a line's own
# \u0001 is escaped as \u0001\u0002, so the separator \u0001\u0003 never occurs in it.
_MARK, _ESCAPED, _SEP = "\u0001", "\u0001\u0002", "\u0001\u0003"


def _dash_null(c: Column) -> Column:
    return F.when(c != "-", c)


def _groups(line: Column, fmt: str) -> Column:
    """All groups of a whole-line match as an 11-slot array (missing fields null), or null
    when the line does not match.

    One ``regexp_replace`` rewrites a matching line as its groups joined by a
    separator (a line that does not match comes back unchanged), so each line is
    matched once instead of once per group. Escaping keeps the separator out of
    the line itself, and the escape never changes whether or how a line matches
    (the marks are ordinary non-space characters).
    """
    rx, n = PATTERNS[fmt], GROUP_COUNT[fmt]
    marked = line.contains(_MARK)
    escaped = F.when(marked, F.replace(line, F.lit(_MARK), F.lit(_ESCAPED))).otherwise(line)
    rewritten = F.regexp_replace(escaped, rx, _SEP.join(f"${i}" for i in range(1, n + 1)))
    parts = F.split(rewritten, _SEP, -1)
    parts = F.when(marked, F.transform(parts, lambda p: F.replace(p, F.lit(_ESCAPED), F.lit(_MARK)))).otherwise(parts)
    pad = F.array_repeat(F.lit(None).cast("string"), 11 - n)
    return F.when(rewritten.contains(_SEP), F.concat(parts, pad))


def parse_access_log(df: DataFrame, line: str = "line", source: str = "source_path",
                     formats: dict[str, str] | None = None) -> DataFrame:
    """Typed access-log fields, chosen by each row's source format.

    One output row per input row: ``ok`` flags lines that match their format in
    full; other rows keep the line with every parsed field null. ``-`` gives null
    for ident, user, bytes, referer and agent; the request splits into method,
    path and protocol only when it has exactly three space-separated parts.

    Every format fills the same group layout, so the typed fields are derived once
    from one array column; the match runs in its own projection and is not
    repeated per field.
    """
    formats = formats or FORMAT_BY_SOURCE
    ln, src = F.col(line), F.col(source)
    groups: Column = F.lit(None).cast("array<string>")
    for path, fmt in formats.items():
        groups = F.when(src == path, _groups(ln, fmt)).otherwise(groups)
    staged = df.withColumn("__g", groups)
    g = F.col("__g")
    staged = staged.withColumns({"__ts": F.try_to_timestamp(g[3], F.lit(LOG_TIME_FORMAT)),
                                 "__req": F.split(g[4], " ", -1)})
    staged = staged.withColumn("ok", g.isNotNull() & F.col("__ts").isNotNull())
    ok = F.col("ok")
    request = F.col("__req")
    three = ok & (F.size(request) == 3)
    fields = {
        "client": g[0], "ident": _dash_null(g[1]), "user": _dash_null(g[2]), "ts": F.col("__ts"),
        "method": F.when(three, request[0]), "path": F.when(three, request[1]),
        "protocol": F.when(three, request[2]),
        "status": g[5].try_cast("int"), "bytes": _dash_null(g[6]).try_cast("bigint"),
        "referer": _dash_null(g[7]), "agent": _dash_null(g[8]),
        "bytes_in": g[9].try_cast("bigint"), "bytes_out": g[10].try_cast("bigint"),
    }
    return staged.select(*df.columns, "ok", *[F.when(ok, fields[f]).alias(f) for f in PARSED_FIELDS])


def event_envelope(df: DataFrame, event_type: str = "nginx", message: str = "line",
                   host: str = "shipper_host", path: str = "source_path", ts: str = "read_at") -> DataFrame:
    """Wrap raw lines as events with time, host, path, type and version."""
    return df.select(F.col(message).alias("message"), F.col(host).alias("host"), F.col(path).alias("path"),
                     F.col(ts).alias("event_time"), F.lit(event_type).alias("type"), F.lit("1").alias("version"))


def first_token(c: Column) -> Column:
    """Text before the first single space (the whole text if there is none)."""
    return F.substring_index(c, " ", 1)


# Client, method, path and query string from the start of an access-log line.
DEFAULT_EXTRACT_PATTERN = r'^(\S+) \S+ \S+ \[[^\]]*\] "(\S+) ([^ ?"]*)(?:\?([^ "]*))?'


def pattern_extract(df: DataFrame, col: str, pattern: str, fields: list[str]) -> DataFrame:
    """One column per regex group; null when the line does not match or the group took no part.

    Spark's ``regexp_extract`` cannot tell an empty group from one that did not
    take part, so the groups are read in Arrow batches with Python's ``re`` (in
    ASCII mode, so ``\\S`` and ``\\w`` mean what they mean in Java). Only the
    line goes to Python; the result is a struct of strings.
    """
    rx = re.compile(pattern, re.ASCII)
    n = len(fields)
    if rx.groups < n:
        raise ValueError(f"pattern has {rx.groups} groups, {n} fields asked")
    schema = ", ".join(f"`{f}` string" for f in fields)

    @F.pandas_udf(f"struct<{schema}>")
    def extract(lines: pd.Series) -> pd.DataFrame:
        rows = []
        for text in lines:
            m = rx.match(text) if isinstance(text, str) else None
            rows.append(m.groups()[:n] if m else (None,) * n)
        return pd.DataFrame(rows, columns=fields, dtype=object)

    return df.withColumn("__g", extract(F.col(col))).select(*df.columns, *[F.col(f"__g.`{f}`").alias(f) for f in fields])
