"""Small hand-built cases for the column helpers and operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.numbers import filter_prime, ipv4_to_long, last_digit, prime_factors_int
from eventide.functions.text import analyze, split_non_word, split_spaces
from eventide.functions.times import parse_iso_instant, parse_tweet_time
from eventide.operators import tags
from eventide.operators.changelog import latest_per_key, live_rows
from eventide.operators.ordered import last_before, next_row
from eventide.operators.relational import histogram_edges, histogram_even, summary_stats


def test_split_non_word_edges(spark):
    df = spark.createDataFrame([(",a b.",), (",,,",), ("",), ("x",), (None,)], "v string")
    got = [r[0] for r in df.select(split_non_word("v")).collect()]
    assert got == [["", "a", "b"], [], [""], ["x"], None]


def test_split_spaces_keeps_empty_words(spark):
    df = spark.createDataFrame([("a  b ",)], "v string")
    assert df.select(split_spaces("v")).first()[0] == ["a", "", "b", ""]


def test_analyze_unicode_terms(spark):
    df = spark.createDataFrame([("Héllo, WÖRLD_x #Tag 12!",)], "v string")
    assert df.select(analyze("v")).first()[0] == ["héllo", "wörld", "x", "tag", "12"]


def test_primes_below_100_by_last_digit(spark):
    df = spark.range(-1, 100).select(F.col("id").alias("n"))
    primes = filter_prime(df, "n").select(last_digit(F.col("n")).alias("d"))
    counts = {r["d"]: r["count"] for r in primes.groupBy("d").count().collect()}
    assert counts == {"1": 5, "2": 1, "3": 7, "5": 1, "7": 6, "9": 5}


def test_prime_sign_and_large_values(spark):
    values = [-7, 0, 1, -1, 2, 2**61 - 1, 2**61 + 1, None]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = sorted(r[0] for r in filter_prime(df, "n").collect())
    assert got == [-7, 2, 2**61 - 1]


def test_prime_factors():
    rows = [f for n in range(10) for f in prime_factors_int(n)]
    assert len(rows) == 13 and sorted(set(rows)) == [2, 3, 5, 7]
    assert prime_factors_int(12) == [2, 2, 3]
    assert prime_factors_int((2**31 - 1) * (2**31 - 1)) == [2**31 - 1, 2**31 - 1]


def test_histograms(spark):
    df = spark.range(0, 51).select(F.col("id").cast("double").alias("v"))
    even = histogram_even(df, "v", 2).orderBy("bucket").collect()
    assert [(r.lower, r.upper, r.n) for r in even] == [(0.0, 25.0, 25), (25.0, 50.0, 26)]
    edges = histogram_edges(df, "v", [0, 5, 25, 50]).orderBy("bucket").collect()
    assert [r.n for r in edges] == [5, 20, 26]
    words = spark.createDataFrame([(w,) for w in ["ab", "ac", "b", "bd", "ef"]], "v string")
    assert [r.n for r in histogram_edges(words, "v", ["a", "b", "c"]).orderBy("bucket").collect()] == [2, 2]
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [r.n for r in histogram_even(same, "v", 3).orderBy("bucket").collect()] == [2, 0, 0]


def test_summary_stats_population(spark):
    r = summary_stats(spark.range(10).select(F.col("id").cast("double").alias("v")), "v").first()
    assert r.n == 10 and r.mean == 4.5 and abs(r.stddev_pop - 2.872281) < 1e-6


def test_tag_globs():
    import re
    rx = re.compile(tags.glob_regex("docker.**"))
    assert rx.match(".docker") and rx.match(".docker.web") and rx.match(".docker..x")
    assert not rx.match(".Docker.x") and not rx.match(".dockerx")
    one = re.compile(tags.glob_regex("app.web.*"))
    assert one.match(".app.web.x") and not one.match(".app.web") and not one.match(".app.web.x.y")


def test_ipv4_and_times(spark):
    df = spark.createDataFrame([("10.0.0.1", "2024-03-01T00:00:01.5Z", "Tue Mar 05 12:34:56 +0000 2024", None),
                                ("256.1.1.1", "2024-03-01T01:00:00+01:00", None, "1709251276974"),
                                ("::1", "2024-03-01", "garbage", None)], "ip string, iso string, tw string, ms string")
    rows = df.select(ipv4_to_long(F.col("ip")).alias("n"), parse_iso_instant("iso").alias("t"),
                     parse_tweet_time("tw", "ms").alias("w")).collect()
    assert rows[0].n == 167772161 and rows[1].n is None and rows[2].n is None
    assert rows[0].t == dt.datetime(2024, 3, 1, 0, 0, 1, 500000) and rows[1].t == dt.datetime(2024, 3, 1, 0, 0)
    assert rows[2].t is None
    assert rows[0].w == dt.datetime(2024, 3, 5, 12, 34, 56) and rows[1].w is not None and rows[2].w is None


def test_changelog_latest_wins_and_deletes(spark):
    rows = [(b"a", b"1", 1), (b"b", b"2", 2), (b"a", b"3", 3), (b"b", None, 4), (None, b"4", 5)]
    df = spark.createDataFrame([(k, v, dt.datetime(2024, 3, 1, 0, 0, t), 0, t) for k, v, t in rows],
                               "key binary, value binary, timestamp timestamp, partition int, offset bigint")
    live = live_rows(latest_per_key(df)).select(F.decode("key", "UTF-8"), F.decode("value", "UTF-8")).collect()
    assert [tuple(r) for r in live] == [("a", "3")]


def test_blocked_order_helpers_cross_blocks(spark):
    data = [(1, i, f"l{i}", "T" if i in (0, 5) else None) for i in range(9)]
    df = spark.createDataFrame(data, "g int, n int, line string, t string")
    nxt = {r.n: r.next_line for r in next_row(df, ["g"], "n", ["line"], block=2).collect()}
    assert nxt == {i: (f"l{i + 1}" if i < 8 else None) for i in range(9)}
    df2 = df.withColumn("t", F.when(F.col("n") == 0, "A").when(F.col("n") == 5, "B"))
    last = {r.n: r.prev for r in last_before(df2, ["g"], "n", "t", "prev", block=2).collect()}
    assert last == {0: None, 1: "A", 2: "A", 3: "A", 4: "A", 5: "A", 6: "B", 7: "B", 8: "B"}


def test_access_log_parse_cases(spark):
    from eventide.operators.accesslog import parse_access_log
    # made-up log lines for the test, one per format plus broken ones
    rows = [
        ("/var/log/httpd/access_log", '10.0.0.1 - - [01/Mar/2024:00:00:01 +0100] "GET /a?x=1 HTTP/1.1" 200 12'),
        ("/var/log/nginx/access.log", '::1 - bob [01/Mar/2024:00:00:02 +0000] "POST /b HTTP/1.1" 404 - "-" "ua \\"q\\" 1"'),
        ("/var/log/httpd/combinedio_log", '1.2.3.4 - - [01/Mar/2024:00:00:03 +0000] "GET / HTTP/1.1" 200 5 "r" "a" 7 9'),
        ("/var/log/httpd/access_log", '10.0.0.1 - - [01/Mar/2024:00:00:01 +0000] "GET /a HTTP/1.1" 200'),
        ("/var/log/nginx/access.log", ""),
        ("/var/log/other", '10.0.0.1 - - [01/Mar/2024:00:00:01 +0000] "GET /a HTTP/1.1" 200 1'),
        ("/var/log/httpd/access_log", '10.0.0.1 - - [01/Mar/2024:00:00:01 +0000] "BREW" 200 1'),
        ("/var/log/nginx/access.log", '1.2.3.4 - - [01/Mar/2024:00:00:03 +0000] "GET /x HTTP/1.1" 200 5 "r" "a\u0001\u0003b"'),
    ]
    df = spark.createDataFrame(rows, "source_path string, line string")
    got = parse_access_log(df).collect()
    assert [r.ok for r in got] == [True, True, True, False, False, False, True, True]
    assert got[0].ts == dt.datetime(2024, 2, 29, 23, 0, 1) and got[0].path == "/a?x=1" and got[0].bytes == 12
    assert got[1].user == "bob" and got[1].bytes is None and got[1].referer is None and got[1].agent == 'ua \\"q\\" 1'
    assert (got[2].bytes_in, got[2].bytes_out, got[2].referer) == (7, 9, "r")
    assert got[3].client is None and got[3].status is None
    assert got[6].method is None and got[6].status == 200
    assert got[7].agent == "a\u0001\u0003b" and got[7].referer == "r"
