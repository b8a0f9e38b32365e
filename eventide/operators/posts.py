"""Social posts and tweets carried on topics: decoding, scoring, matching, keyed versions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.jsonx import is_json_object, utf8
from eventide.functions.text import analyze, clean_terms
from eventide.functions.times import parse_iso_instant, parse_tweet_time
from eventide.operators.relational import attach_row

# Fields read from a post object; everything else in the payload is ignored.
POST_SCHEMA = "id string, created_at string, content string, language string, account struct<acct string>"
# Fields read from a tweet object.
TWEET_SCHEMA = "id_str string, created_at string, timestamp_ms string, text string, user struct<screen_name string>, lang string"


def decode_posts(records: DataFrame, objects_only: bool = True,
                 extra: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Post rows from ``posts`` records: coordinates, record time and the post fields.

    With ``objects_only`` values that are not JSON objects are dropped; otherwise
    they stay with null fields (as long as the value itself is not null). Record
    coordinates (partition, offset, timestamp) are carried when the input has them.
    ``extra`` names further columns and how to get them from the value's text.
    """
    extra = extra or {}
    rec = records.where((F.col("topic") == "posts") & F.col("value").isNotNull())
    coords = [c for c in ("partition", "offset", "timestamp") if c in records.columns]
    text = utf8("value")
    obj = is_json_object(text)
    if objects_only:
        rec = rec.where(obj)
        data = F.from_json(text, POST_SCHEMA)
    else:
        data = F.when(obj, F.from_json(text, POST_SCHEMA))
    out = rec.select(*coords, *(get(text).alias(name) for name, get in extra.items()), data.alias("d"))
    return out.select(*coords, *extra,
                      F.col("d.id").alias("id"), F.col("d.created_at").alias("created_at"),
                      parse_iso_instant("d.created_at").alias("created_ts"),
                      F.col("d.content").alias("content"), F.col("d.language").alias("language"),
                      F.col("d.account.acct").alias("account"))


def decode_tweets(records: DataFrame, objects_only: bool = True) -> DataFrame:
    """Tweet rows from ``tweets`` records; with ``objects_only`` only JSON-object values,
    otherwise every non-null value keeps a row (null fields when it is not an object)."""
    rec = records.where((F.col("topic") == "tweets") & F.col("value").isNotNull())
    coords = [c for c in ("partition", "offset", "timestamp") if c in records.columns]
    text = utf8("value")
    obj = is_json_object(text)
    if objects_only:
        rec = rec.where(obj)
        data = F.from_json(text, TWEET_SCHEMA)
    else:
        data = F.when(obj, F.from_json(text, TWEET_SCHEMA))
    out = rec.select(*coords, data.alias("d"))
    return out.select(*coords, F.col("d.id_str").alias("id_str"),
                      F.col("d.created_at").alias("created_at_text"),
                      parse_tweet_time("d.created_at", "d.timestamp_ms").alias("created_at"),
                      F.col("d.text").alias("text"), F.col("d.user.screen_name").alias("screen_name"),
                      F.col("d.lang").alias("lang"))


def account_handle(acct: Column) -> Column:
    """Account name without the '@domain' part."""
    return F.substring_index(acct, "@", 1)


def latest_version(posts: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: the latest record time, ties to higher partition then offset.

    A single ``max_by`` aggregate, so partial results combine before the shuffle
    and a hot key never gathers its rows in one place.
    """
    order = F.struct("timestamp", "partition", "offset")
    cols = [c for c in posts.columns if c != key]
    kept = posts.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("r"))
    return kept.select(key, "r.*")


def first_version(posts: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: the earliest record time, ties to lower partition then offset."""
    order = F.struct("timestamp", "partition", "offset")
    cols = [c for c in posts.columns if c != key]
    kept = posts.groupBy(key).agg(F.min_by(F.struct(*cols), order).alias("r"))
    return kept.select(key, "r.*")


def lexicon_table(word_lists: DataFrame, list_name: str = "lexicon") -> DataFrame:
    """``term, weight`` of a lexicon, terms trimmed and lower-cased, one row per term."""
    return (word_lists.where(F.col("list_name") == list_name)
            .select(clean_terms("term").alias("term"), F.col("weight").cast("double").alias("weight"))
            .groupBy("term").agg(F.max("weight").alias("weight")))


def term_set(word_lists: DataFrame, *list_names: str) -> DataFrame:
    """Distinct cleaned terms of the named lists."""
    return (word_lists.where(F.col("list_name").isin(list(list_names)))
            .select(clean_terms("term").alias("term")).distinct())


def lexicon_sentiment(posts: DataFrame, lexicon: DataFrame, text: str = "content",
                      keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Sum of lexicon weights over every token occurrence, labelled by its sign.

    Tokens are exploded with only the row keys, matched against the lexicon with an
    equi-join (Spark broadcasts a lexicon below its byte threshold), summed per row
    with partial aggregation, and joined back; rows without a matching token score 0.
    ``keys`` must identify a row.
    """
    tokens = posts.select(*keys, F.explode(analyze(text)).alias("term"))
    sums = (tokens.join(lexicon, "term", "inner")
            .groupBy(*keys).agg(F.sum("weight").alias("__score")))
    scored = posts.join(sums, list(keys), "left").withColumn("score", F.coalesce("__score", F.lit(0.0))).drop("__score")
    return scored.withColumn("label", F.when(F.col("score") > 0, "positive")
                             .when(F.col("score") < 0, "negative").otherwise("neutral"))


def keyword_matches(posts: DataFrame, keywords: DataFrame, text: str = "content") -> DataFrame:
    """Posts with at least one token equal to a tracked keyword; ``matched`` lists them."""
    kw = keywords.agg(F.collect_set("term").alias("kw"))
    found = attach_row(posts, kw).withColumn(
        "matched", F.array_sort(F.array_intersect(F.array_distinct(analyze(text)), F.col("kw")))).drop("kw")
    return found.where(F.size("matched") > 0)
