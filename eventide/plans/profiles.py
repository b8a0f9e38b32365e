"""Profile changelog jobs: fold to a table, publish back, enrich posts as they stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.jsonx import utf8
from eventide.operators import changelog as C
from eventide.operators.posts import account_handle, decode_posts
from eventide.session import prepare, work_dir
from eventide.sinks.topics import publish_batch, read_published
from eventide.sources.tables import stream_table
from eventide.streaming.changes import ChangeTable
from eventide.streaming.runner import for_each_batch


def _state(out_dir: str) -> ChangeTable:
    """The latest record of each profile key, deletes included so that a late record can't revive one."""
    return ChangeTable(f"{out_dir}/state", ["key"], ["timestamp", "partition", "offset"])


def profile_changelog_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current profile per account: latest record per key wins, a null value deletes.

    The topic is folded per micro-batch. A batch writes the keys it holds records of, not
    the whole table, and a retried batch writes the same again.
    """
    prepare(spark)
    out = out_dir or work_dir(spark, "profiles")
    state = _state(out)
    rec = stream_table(spark, data_dir, "topic_records").where(F.col("topic") == "profiles")
    for_each_batch(rec, lambda batch, batch_id: state.write(C.latest_per_key(batch), batch_id), f"{out}/_checkpoint")
    found = state.read(spark)
    if found is None:
        return spark.createDataFrame([], "account string, value_text string, display_name string, followers bigint")
    return C.profile_table(found)


PROFILES_CTE = """
pr AS (SELECT key, value, "timestamp", "partition", "offset" FROM topic_records
       WHERE topic = 'profiles' AND key IS NOT NULL),
latest AS (SELECT key, value FROM (
             SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
             FROM pr) WHERE rn = 1),
profiles AS (
  SELECT decode(key) AS account, decode(value) AS value_text,
         CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), '$.display_name') END AS display_name,
         CASE WHEN json_valid(decode(value)) THEN TRY_CAST(json_extract(decode(value), '$.followers') AS BIGINT) END AS followers
  FROM latest WHERE value IS NOT NULL
)"""

PROFILE_CHANGELOG_TABLE_SQL = f"WITH {PROFILES_CTE}\nSELECT * FROM profiles"


def profile_table_to_changelog(spark: SparkSession, data_dir: str, topic: str = "profiles-compacted",
                               out_dir: str | None = None) -> DataFrame:
    """Publish the current profile table as one keyed record per account; return key and value text."""
    prepare(spark)
    out = out_dir or work_dir(spark, "profiles-out")
    table = profile_changelog_table(spark, data_dir, f"{out}/fold")
    records = table.select(F.encode("account", "UTF-8").alias("key"), F.encode("value_text", "UTF-8").alias("value"),
                           F.lit(topic).alias("topic"))
    publish_batch(records, f"{out}/topic")
    pub = read_published(spark, f"{out}/topic")
    return pub.select(utf8("key").alias("key_text"), utf8("value").alias("value_text"))


PROFILE_TABLE_TO_CHANGELOG_SQL = f"WITH {PROFILES_CTE}\nSELECT account AS key_text, value_text FROM profiles"


def post_enrich_latest_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts enriched with their account's profile as known when the post's batch is processed.

    Per micro-batch: fold that batch's profile records into the profile state,
    then left-join the batch's posts (by account handle) to the new state. A post
    therefore sees every profile change that arrived up to its own batch.
    """
    prepare(spark)
    out = out_dir or work_dir(spark, "enrich")
    state = _state(out)
    rec = stream_table(spark, data_dir, "topic_records").where(F.col("topic").isin("posts", "profiles"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        state.write(C.latest_per_key(batch.where(F.col("topic") == "profiles")), batch_id)
        profiles = C.profile_table(state.read(spark, below=batch_id + 1))
        posts = decode_posts(batch).withColumn("handle", account_handle(F.col("account")))
        enriched = posts.join(profiles, posts["handle"] == profiles["account"], "left").select(
            "partition", "offset", "id", posts["account"], "display_name", "followers")
        enriched.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        batch.unpersist()

    for_each_batch(rec, write, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows").select("partition", "offset", "id", "account", "display_name", "followers")


def _enrich_sql() -> str:
    from eventide.plans.topics import POSTS_CTE
    return f"""WITH {POSTS_CTE}, {PROFILES_CTE}
SELECT p."partition", p."offset", p.id, p.account, f.display_name, f.followers
FROM posts p LEFT JOIN profiles f ON split_part(p.account, '@', 1) = f.account"""


# With the whole topic in one micro-batch every post sees the final profiles.
POST_ENRICH_LATEST_PROFILE_SQL = _enrich_sql()
