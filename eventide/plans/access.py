"""Web-log jobs: parse as a stream, locate, aggregate for dashboards, archive and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import accesslog as A
from eventide.operators.geo import geoip_enrich
from eventide.operators.relational import change_from_previous, group_count
from eventide.session import land, prepare, ship_code, work_dir
from eventide.sinks.topics import header_text, publish_stream, read_published, with_headers
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.runner import append_files, for_each_batch

PARSED_COLUMNS = ["source_path", "line", "ok"] + A.PARSED_FIELDS


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "access_lines")


def parse_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Parse new log files as a stream; keep rejected lines flagged, never dropped.

    Each micro-batch is written once under ``parsed/batch=<id>`` (overwritten on a
    retry, so a replay is harmless) together with the side totals per source
    gathered from the same parsed batch. Returns the output folder.
    """
    out_dir = out_dir or work_dir(spark, "access-parse")
    stream = A.parse_access_log(stream_table(spark, data_dir, "access_lines")).select(*PARSED_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{out_dir}/parsed/batch={batch_id}")
        counters = batch.groupBy("source_path").agg(
            F.count(F.lit(1)).alias("n_lines"), F.count_if("ok").alias("n_ok"),
            F.count_if(~F.col("ok")).alias("n_bad"),
            F.coalesce(F.sum(F.when(F.col("ok"), F.col("bytes"))), F.lit(0)).cast("bigint").alias("total_bytes"))
        counters.write.mode("overwrite").parquet(f"{out_dir}/counters/batch={batch_id}")
        batch.unpersist()

    for_each_batch(stream, write, f"{out_dir}/_checkpoint")
    return out_dir


def _parsed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.parse_access_log(_lines(spark, data_dir)).select(*PARSED_COLUMNS)


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed access-log records from a stream over the landed log lines, bad lines flagged."""
    prepare(spark)
    out = parse_stream(spark, data_dir)
    return spark.read.parquet(f"{out}/parsed").select(*PARSED_COLUMNS)


_Q = r'"((?:[^"\\]|\\+[^"\\]|\\+")*)"'
_HEAD = r"^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] " + _Q + r" (\d{3}) (\d+|-)"
_DUCK_PATTERNS = {"common": _HEAD + "$", "combined": _HEAD + " " + _Q + " " + _Q + "$",
                  "combinedio": _HEAD + " " + _Q + " " + _Q + r" (\d+) (\d+)$"}
_DUCK_NAMES = {"common": "['c','i','u','t','r','s','b']", "combined": "['c','i','u','t','r','s','b','rf','ag']",
               "combinedio": "['c','i','u','t','r','s','b','rf','ag','bi','bo']"}


def _duck_branch(source: str, fmt: str) -> str:
    pat = _DUCK_PATTERNS[fmt].replace("'", "''")
    rf = "x.rf" if fmt != "common" else "NULL"
    ag = "x.ag" if fmt != "common" else "NULL"
    bi = "x.bi" if fmt == "combinedio" else "NULL"
    bo = "x.bo" if fmt == "combinedio" else "NULL"
    return f"""
  SELECT shipper_host, source_path, line, read_at,
         regexp_matches(line, '{pat}') AND try_strptime(x.t, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL AS ok,
         x.c, x.i, x.u, try_strptime(x.t, '%d/%b/%Y:%H:%M:%S %z') AS t, string_split(x.r, ' ') AS req, x.s, x.b,
         {rf} AS rf, {ag} AS ag, {bi} AS bi, {bo} AS bo
  FROM (SELECT *, regexp_extract(line, '{pat}', {_DUCK_NAMES[fmt]}) AS x FROM access_lines
        WHERE source_path = '{source}')"""


PARSE_CTE = "p AS (" + " UNION ALL ".join(_duck_branch(src, fmt) for src, fmt in A.FORMAT_BY_SOURCE.items()) + f"""
  UNION ALL
  SELECT shipper_host, source_path, line, read_at, false, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM access_lines WHERE source_path NOT IN ({", ".join("'" + s + "'" for s in A.FORMAT_BY_SOURCE)})
),
parsed AS (
  SELECT source_path, line, ok,
    CASE WHEN ok THEN c END AS client,
    CASE WHEN ok AND i <> '-' THEN i END AS ident,
    CASE WHEN ok AND u <> '-' THEN u END AS "user",
    CASE WHEN ok THEN t END AS ts,
    CASE WHEN ok AND len(req) = 3 THEN req[1] END AS method,
    CASE WHEN ok AND len(req) = 3 THEN req[2] END AS path,
    CASE WHEN ok AND len(req) = 3 THEN req[3] END AS protocol,
    CASE WHEN ok THEN CAST(s AS INTEGER) END AS status,
    CASE WHEN ok AND b <> '-' THEN CAST(b AS BIGINT) END AS bytes,
    CASE WHEN ok AND rf <> '-' THEN rf END AS referer,
    CASE WHEN ok AND ag <> '-' THEN ag END AS agent,
    CASE WHEN ok THEN CAST(bi AS BIGINT) END AS bytes_in,
    CASE WHEN ok THEN CAST(bo AS BIGINT) END AS bytes_out,
    shipper_host, read_at
  FROM p
)"""

ACCESS_LOG_PARSE_SQL = f"""WITH {PARSE_CTE}
SELECT source_path, line, ok, client, ident, "user", ts, method, path, protocol, status, bytes,
       referer, agent, bytes_in, bytes_out FROM parsed"""


def access_parse_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, parsed, rejected and bytes per log source, gathered by the parse stream itself."""
    prepare(spark)
    out = parse_stream(spark, data_dir)
    c = spark.read.parquet(f"{out}/counters")
    return c.groupBy("source_path").agg(*[F.sum(x).cast("bigint").alias(x) for x in
                                          ("n_lines", "n_ok", "n_bad", "total_bytes")])


ACCESS_PARSE_COUNTERS_SQL = f"""WITH {PARSE_CTE}
SELECT source_path, count(*) AS n_lines, count(*) FILTER (WHERE ok) AS n_ok, count(*) FILTER (WHERE NOT ok) AS n_bad,
       CAST(coalesce(sum(bytes) FILTER (WHERE ok), 0) AS BIGINT) AS total_bytes
FROM parsed GROUP BY source_path"""


def access_event_envelope(spark: SparkSession, data_dir: str, event_type: str = "nginx") -> DataFrame:
    """Each raw line wrapped as an event with time, host, path, type and version."""
    return A.event_envelope(_lines(spark, data_dir), event_type)


ACCESS_EVENT_ENVELOPE_SQL = """
SELECT line AS message, shipper_host AS host, source_path AS path, read_at AS event_time,
       'nginx' AS type, '1' AS version FROM access_lines
"""


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _parsed_batch(spark, data_dir).where("ok")
    return geoip_enrich(parsed, "client", read_table(spark, data_dir, "ip_blocks"))


def access_log_geoip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country, city and coordinates of each parsed request's client address."""
    return _located(spark, data_dir).select("client", "ts", "status", "bytes", "country_code", "country",
                                            "city", "lat", "lon")


GEO_CTE = r"""
ok AS (SELECT * FROM parsed WHERE ok),
num AS (
  SELECT *, CASE WHEN regexp_full_match(client, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
                  AND list_bool_and(list_transform(string_split(client, '.'), lambda x: CAST(x AS BIGINT) <= 255))
             THEN CAST(string_split(client, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(client, '.')[2] AS BIGINT) * 65536
                + CAST(string_split(client, '.')[3] AS BIGINT) * 256 + CAST(string_split(client, '.')[4] AS BIGINT) END AS ipn
  FROM ok
),
located AS (
  SELECT num.*, b.country_code, b.country, b.city, b.lat, b.lon
  FROM num LEFT JOIN ip_blocks b ON num.ipn BETWEEN b.first_ip AND b.last_ip
)"""

ACCESS_LOG_GEOIP_SQL = f"""WITH {PARSE_CTE}, {GEO_CTE}
SELECT client, ts, status, bytes, country_code, country, city, lat, lon FROM located"""


def access_geo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per client country (null for unlocated clients)."""
    return _located(spark, data_dir).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))


ACCESS_GEO_TOTALS_SQL = f"""WITH {PARSE_CTE}, {GEO_CTE}
SELECT country_code, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM located GROUP BY country_code"""


def access_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly visits and bytes per serving host with the change from its previous hour."""
    lines = _lines(spark, data_dir)
    parsed = A.parse_access_log(lines).where("ok")
    hourly = parsed.groupBy("shipper_host", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    return change_from_previous(hourly, "shipper_host", "hour", "visits", "visits_change")


ACCESS_TIMESERIES_SQL = f"""WITH {PARSE_CTE},
h AS (SELECT shipper_host, date_trunc('hour', ts) AS hour, count(*) AS visits,
             CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes FROM parsed WHERE ok GROUP BY 1, 2)
SELECT shipper_host, hour, visits, bytes,
       visits - lag(visits) OVER (PARTITION BY shipper_host ORDER BY hour) AS visits_change FROM h"""


def access_date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per UTC hour across all servers, empty hours shown as zero."""
    ok = _parsed_batch(spark, data_dir).where("ok")
    hourly = land(ok.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(F.count(F.lit(1)).alias("visits")), "visits")
    span = hourly.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return grid.join(hourly, "hour", "left").select("hour", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"))


ACCESS_DATE_HISTOGRAM_SQL = f"""WITH {PARSE_CTE},
h AS (SELECT date_trunc('hour', ts) AS hour, count(*) AS visits FROM parsed WHERE ok GROUP BY 1),
g AS (SELECT unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS hour
      FROM parsed WHERE ok)
SELECT g.hour, coalesce(h.visits, 0) AS visits FROM g LEFT JOIN h ON g.hour = h.hour"""


def access_first_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines counted by their first space-separated field."""
    return group_count(_lines(spark, data_dir).select(A.first_token(F.col("line")).alias("token")), "token")


ACCESS_FIRST_TOKEN_COUNT_SQL = """
SELECT split_part(line, ' ', 1) AS token, count(*) AS n FROM access_lines GROUP BY 1
"""


def access_pattern_extract(spark: SparkSession, data_dir: str,
                           pattern: str = A.DEFAULT_EXTRACT_PATTERN) -> DataFrame:
    """Client, method, path and query string of each raw line, by one pattern."""
    ship_code(spark)
    lines = _lines(spark, data_dir).select("line")
    return A.pattern_extract(lines, "line", pattern, ["client", "method", "path", "query"])


_EXTRACT = A.DEFAULT_EXTRACT_PATTERN.replace("'", "''")
_EXTRACT_WITH_QUERY = r'^(\S+) \S+ \S+ \[[^\]]*\] "(\S+) ([^ ?"]*)\?([^ "]*)'.replace("'", "''")

ACCESS_PATTERN_EXTRACT_SQL = f"""
SELECT line,
  CASE WHEN regexp_matches(line, '{_EXTRACT}') THEN regexp_extract(line, '{_EXTRACT}', 1) END AS client,
  CASE WHEN regexp_matches(line, '{_EXTRACT}') THEN regexp_extract(line, '{_EXTRACT}', 2) END AS method,
  CASE WHEN regexp_matches(line, '{_EXTRACT}') THEN regexp_extract(line, '{_EXTRACT}', 3) END AS path,
  CASE WHEN regexp_matches(line, '{_EXTRACT_WITH_QUERY}') THEN regexp_extract(line, '{_EXTRACT_WITH_QUERY}', 4) END AS query
FROM access_lines
"""


# ---------------------------------------------------------------- streams out

def access_log_shipping(spark: SparkSession, data_dir: str, target: str | None = None,
                        bootstrap: str | None = None) -> DataFrame:
    """Publish every log line three ways, each to its own topic, from one stream.

    ``access-raw`` carries the line, ``access-wrapped`` a JSON event envelope and
    ``access-parsed`` the parsed fields of lines that parse. Every record carries
    its input's source path, line and read time as headers. The checkpoint makes
    a restart resume without loss or repeats. Returns the published records.
    """
    prepare(spark)
    out = target or work_dir(spark, "access-shipping")
    lines = stream_table(spark, data_dir, "access_lines")
    parsed = A.parse_access_log(lines)
    headers = {"source_path": F.col("source_path"), "line": F.col("line"),
               "read_at": F.date_format("read_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")}
    raw = F.struct(F.lit("access-raw").alias("topic"), F.col("line").alias("value"))
    wrapped = F.struct(F.lit("access-wrapped").alias("topic"), F.to_json(F.struct(
        F.col("line").alias("message"), F.col("shipper_host").alias("host"), F.col("source_path").alias("path"),
        F.date_format("read_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("@timestamp"),
        F.lit("1").alias("@version"))).alias("value"))
    parsed_fields = F.struct(F.col("source_path"), F.col("line"), F.col("ok"), *[F.col(f) for f in A.PARSED_FIELDS])
    as_json = F.struct(F.lit("access-parsed").alias("topic"),
                       F.to_json(parsed_fields, {"ignoreNullFields": "false"}).alias("value"))
    fanned = parsed.select("*", F.explode(F.array(raw, wrapped, F.when(F.col("ok"), as_json))).alias("rec"))
    records = with_headers(fanned.where(F.col("rec").isNotNull()), **headers).select(
        F.lit(None).cast("binary").alias("key"), F.col("rec.value").cast("binary").alias("value"),
        F.col("rec.topic").alias("topic"), "headers")
    publish_stream(records, out, f"{out}/_checkpoint", bootstrap=bootstrap)
    if bootstrap:
        return records.sparkSession.createDataFrame([], "topic string, source_path string, line string, read_at timestamp")
    pub = read_published(spark, out)
    return pub.select("topic", header_text("source_path").alias("source_path"), header_text("line").alias("line"),
                      F.to_timestamp(header_text("read_at")).alias("read_at"))


ACCESS_LOG_SHIPPING_SQL = f"""WITH {PARSE_CTE}
SELECT 'access-raw' AS topic, source_path, line, read_at FROM parsed
UNION ALL SELECT 'access-wrapped', source_path, line, read_at FROM parsed
UNION ALL SELECT 'access-parsed', source_path, line, read_at FROM parsed WHERE ok"""


def access_log_to_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse and locate a log stream into JSON-lines files; unparsable lines go aside.

    One stream, one pass per micro-batch: parsed rows (with place fields from the
    block table, joined stream-to-static) are appended as JSON lines, rejected
    lines (line and source path) to a separate folder. Both writes are keyed by
    the batch id, so a retried batch replaces its own files.
    """
    prepare(spark)
    out = out_dir or work_dir(spark, "access-files")
    blocks = read_table(spark, data_dir, "ip_blocks")
    parsed = A.parse_access_log(stream_table(spark, data_dir, "access_lines"))
    located = geoip_enrich(parsed, "client", blocks)
    keep = ["client", "ts", "method", "path", "status", "bytes", "country_code", "city"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.where("ok").select(*keep, "country", "lat", "lon", "ident", "user", "protocol", "referer", "agent")
         .write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .json(f"{out}/records/batch={batch_id}"))
        batch.where(~F.col("ok")).select("line", "source_path").write.mode("overwrite").json(
            f"{out}/rejected/batch={batch_id}")
        batch.unpersist()

    for_each_batch(located, write, f"{out}/_checkpoint")
    schema = ("client string, ts timestamp, method string, path string, status int, bytes bigint, "
              "country_code string, city string")
    return spark.read.schema(schema).json(f"{out}/records").select(*keep)


ACCESS_LOG_TO_FILES_SQL = f"""WITH {PARSE_CTE}, {GEO_CTE}
SELECT client, ts, method, path, status, bytes, country_code, city FROM located"""


def access_time_partitioned_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive raw lines in yy-MM-dd/HHmm/ss folders from read time floored to 10 minutes.

    Folder names come from ``window(read_at, '10 minutes').start``; the three
    levels are partition columns, so the file sink writes each row once and a
    reader can prune by day or by slot.
    """
    prepare(spark)
    out = out_dir or work_dir(spark, "access-archive")
    lines = stream_table(spark, data_dir, "access_lines")
    slot = F.window("read_at", "10 minutes").start
    shaped = lines.select(F.col("line").alias("value"), F.date_format(slot, "yy-MM-dd").alias("day"),
                          F.date_format(slot, "HHmm").alias("hhmm"), F.date_format(slot, "ss").alias("ss"))
    append_files(shaped, out, f"{out}/_checkpoint", fmt="text", partition_by=["day", "hhmm", "ss"])
    back = spark.read.schema("value string, day string, hhmm string, ss string").text(out)
    return back.select(F.concat_ws("/", "day", "hhmm", "ss").alias("folder"), F.col("value").alias("line"))


ACCESS_TIME_PARTITIONED_ARCHIVE_SQL = """
SELECT strftime(time_bucket(INTERVAL 10 MINUTE, read_at), '%y-%m-%d/%H%M/%S') AS folder, line FROM access_lines
"""


def access_rolling_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           interval: str = "30 seconds") -> DataFrame:
    """Store raw lines as text files, a new file set per 30-second processing-time trigger."""
    prepare(spark)
    out = out_dir or work_dir(spark, "access-rolling")
    lines = stream_table(spark, data_dir, "access_lines").select(F.col("line").alias("value"))
    query = (lines.writeStream.format("text").option("path", out)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(processingTime=interval).start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema("value string").text(out).select(F.col("value").alias("line"))


ACCESS_ROLLING_ARCHIVE_SQL = "SELECT line FROM access_lines"
