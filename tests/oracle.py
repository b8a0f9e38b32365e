"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["feed_lines", "topic_records", "access_lines", "ip_blocks", "training_posts", "ad_events",
          "tagged_records", "bulk_lines", "container_metrics", "number_lines", "word_lists",
          "lineitem", "embeddings"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.7g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.7g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(r):
    return tuple((x is None, repr(x)) for x in r)


def assert_same(df, con, sql: str) -> None:
    got = rows_of_spark(df)
    names, want = rows_of_duck(con, sql)
    assert list(df.columns) == names, (df.columns, names)
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got_s) == len(want_s), (len(got_s), len(want_s))
    for g, w in zip(got_s, want_s):
        assert g == w, (g, w)
