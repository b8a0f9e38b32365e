"""Jobs over forwarded records: container logs, routing, stream counts and relays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.jsonx import utf8
from eventide.operators import tags as T
from eventide.session import prepare, table_name, work_dir
from eventide.sources.tables import is_dir, read_table, stream_table
from eventide.streaming.changes import running_table
from eventide.streaming.runner import append_files, for_each_batch


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "tagged_records")


def docker_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container records with the JSON held in their log field unpacked."""
    return T.parse_container_logs(_records(spark, data_dir))


DOCKER_CTE = r"""
d AS (
  SELECT tag, time, json_extract_string(record, '$.container_name') AS container_name,
         json_extract_string(record, '$.source') AS source, json_extract_string(record, '$.log') AS log
  FROM tagged_records WHERE regexp_full_match('.' || tag, '\.docker(?:\.[^.]*)*')
),
o AS (SELECT *, CASE WHEN json_valid(log) THEN CASE WHEN json_type(log) = 'OBJECT' THEN log END END AS obj FROM d),
docker AS (
  SELECT tag, time, container_name, source, log, obj IS NOT NULL AS parsed,
         json_extract_string(obj, '$.level') AS level, json_extract_string(obj, '$.msg') AS msg,
         TRY_CAST(json_extract_string(obj, '$.latency_ms') AS BIGINT) AS latency_ms,
         json_extract_string(obj, '$.path') AS path
  FROM o
)"""

DOCKER_LOG_PARSE_SQL = f"WITH {DOCKER_CTE}\nSELECT * FROM docker"


def container_error_burst(spark: SparkSession, data_dir: str, kinds=("warn", "error"),
                          size: str = "10 minutes") -> DataFrame:
    """Containers logging every listed level within the same ten-minute window."""
    parsed = T.parse_container_logs(_records(spark, data_dir)).where("parsed")
    return T.co_occurring(parsed, "container_name", "time", "level", kinds, size)


CONTAINER_ERROR_BURST_SQL = f"""WITH {DOCKER_CTE}
SELECT container_name, time_bucket(INTERVAL 10 MINUTE, time) AS window_start, count(*) AS n_records
FROM docker WHERE parsed GROUP BY 1, 2
HAVING count(*) FILTER (WHERE level = 'warn') > 0 AND count(*) FILTER (WHERE level = 'error') > 0"""


def tag_routing(spark: SparkSession, data_dir: str, rules=T.DEFAULT_ROUTES, out_dir: str | None = None) -> DataFrame:
    """Route every record by its first matching tag pattern; each route gets its own folder."""
    prepare(spark)
    out = out_dir or work_dir(spark, "tag-routes")
    routed = T.route_by_tag(_records(spark, data_dir), rules)
    routed.write.partitionBy("route").parquet(out)
    back = spark.read.schema("tag string, time timestamp, record string, route string").parquet(out)
    return back.select("tag", "time", "record", "route")


TAG_ROUTING_SQL = r"""
SELECT tag, time, record,
  CASE WHEN regexp_full_match('.' || tag, '\.docker(?:\.[^.]*)*') THEN 'containers'
       WHEN regexp_full_match('.' || tag, '\.app\.web\.[^.]*') THEN 'web'
       WHEN regexp_full_match('.' || tag, '\.mastodon\.[^.]*') THEN 'posts'
       WHEN regexp_full_match('.' || tag, '(?:\.[^.]*)*') THEN 'other' END AS route
FROM tagged_records"""


def tag_stream_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running count of records per tag over the record stream.

    State holds one row per tag, so it is bounded by the number of tags.
    """
    prepare(spark)
    out = out_dir or work_dir(spark, "tag-count")
    counts = stream_table(spark, data_dir, "tagged_records").groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return running_table(counts, ["tag"], f"{out}/result", f"{out}/_checkpoint")


TAG_STREAM_COUNT_SQL = "SELECT tag, count(*) AS n FROM tagged_records GROUP BY tag"

# The envelope's schema part: field names and types of a forwarded record.
ENVELOPE_SCHEMA_JSON = ('{"type":"struct","fields":[{"field":"tag","type":"string"},'
                        '{"field":"time","type":"timestamp"},{"field":"record","type":"string"}]}')


def tagged_schema_envelope(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records to a topic as JSON carrying its own schema, then back to files by a second stream.

    Both streams keep their own checkpoint, so either restarts without loss or repeats.
    """
    prepare(spark)
    out = out_dir or work_dir(spark, "envelope")
    src = stream_table(spark, data_dir, "tagged_records")
    payload = F.to_json(F.struct("tag", F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("time"),
                                 "record"))
    value = F.concat(F.lit('{"schema":'), F.lit(ENVELOPE_SCHEMA_JSON), F.lit(',"payload":'), payload, F.lit("}"))
    records = src.select(F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"),
                         F.lit("tagged-envelope").alias("topic"))
    append_files(records, f"{out}/topic", f"{out}/_checkpoint_out")
    topic_stream = spark.readStream.schema(records.schema).parquet(f"{out}/topic")
    back = topic_stream.select(F.from_json(utf8("value"), "payload struct<tag string, time string, record string>").alias("e"))
    rows = back.select(F.col("e.payload.tag").alias("tag"), F.to_timestamp("e.payload.time").alias("time"),
                       F.col("e.payload.record").alias("record"))
    append_files(rows, f"{out}/files", f"{out}/_checkpoint_in")
    return spark.read.parquet(f"{out}/files").select("tag", "time", "record")


TAGGED_SCHEMA_ENVELOPE_SQL = "SELECT tag, time, record FROM tagged_records"


def tagged_table_relay(spark: SparkSession, data_dir: str, table: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Stream records into a named table, adding the micro-batch that wrote them.

    The table is partitioned by ``batch_id`` and each batch overwrites only its own
    partition, so a retried batch replaces rather than duplicates its rows. The table is
    created if missing and never dropped; a restart on the same folder finds its earlier
    batches. Without a name, it gets one of its own for the output folder.
    """
    prepare(spark)
    out = out_dir or work_dir(spark, "relay")
    table = table or table_name("tagged_relay", out)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (tag string, time timestamp, record string, batch_id bigint) "
              f"USING parquet PARTITIONED BY (batch_id) LOCATION '{out}/table'")
    if is_dir(spark, f"{out}/table"):
        spark.sql(f"MSCK REPAIR TABLE {table}")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("tag", "time", "record").createOrReplaceTempView("relay_batch")
        batch.sparkSession.sql(f"INSERT OVERWRITE {table} PARTITION (batch_id = {batch_id}) SELECT * FROM relay_batch")

    for_each_batch(stream_table(spark, data_dir, "tagged_records"), write, f"{out}/_checkpoint")
    return spark.read.table(table).select("tag", "time", "record", "batch_id")
