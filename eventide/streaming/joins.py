"""Stream-stream joins with watermarks: open-ended, time-bounded and same-window."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


#: Pairs that one task compares when busy users and ads are cut into blocks.
TASK_PAIRS = 16_000_000


def click_after_join(impressions: DataFrame, clicks: DataFrame, gap_seconds: int = 10,
                     delay: str | None = "30 minutes", block: int | None = None) -> DataFrame:
    """Pairs of impression and click of the same user and ad, the click more than ``gap`` later.

    Both sides are watermarked so late rows are dropped, unless ``delay`` is None. There is
    no upper time bound, so impression state never expires; prefer :func:`click_within_join`.
    The pairs of a busy user and ad grow with the square of its rows. ``block``, for tables and
    the batches of a stream, cuts such rows into blocks of about that many. Each block of
    impressions then meets each block of clicks by itself, and there are as many tasks as the pairs need.
    Input columns: ``imp_ts, imp_value, imp_user, imp_ad`` and
    ``click_ts, click_value, click_user, click_ad`` (renamed apart beforehand).
    """
    i = impressions.withWatermark("imp_ts", delay) if delay else impressions
    c = clicks.withWatermark("click_ts", delay) if delay else clicks
    same = (F.col("click_user") == F.col("imp_user")) & (F.col("click_ad") == F.col("imp_ad"))
    if block:
        i, c = _in_blocks(i, c, block)
        same = F.col("click_blocks") == F.col("imp_blocks")
    later = F.col("click_ts") > F.col("imp_ts") + F.expr(f"INTERVAL {gap_seconds} SECONDS")
    return i.join(c, same & later, "inner").drop("imp_blocks", "click_blocks")


def _in_blocks(impressions: DataFrame, clicks: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with a text that is equal where a block of impressions meets a block of clicks."""
    # Adding zero makes negative zero equal to zero in the text, as it is in a join.
    key = lambda side: F.concat_ws(" ", *((F.col(f"{side}_{c}") + F.lit(0.0)).cast("string") for c in ("user", "ad")))
    keyed = {side: rows.where(F.col(f"{side}_user").isNotNull() & F.col(f"{side}_ad").isNotNull()).withColumn("__key", key(side))
             for side, rows in (("imp", impressions), ("click", clicks))}
    imps, their_clicks = (rows.groupBy("__key").agg(F.count(F.lit(1)).alias(side)) for side, rows in keyed.items())
    sizes = imps.join(their_clicks, "__key")
    pairs = sizes.agg(F.sum(F.col("imp").cast("double") * F.col("click"))).first()[0] or 0
    tasks = max(int(impressions.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(pairs // TASK_PAIRS) + 1)
    busy = sizes.where((F.col("imp") > block) | (F.col("click") > block)).select(
        "__key", *(F.ceil(F.col(side) / block).alias(f"__{side}") for side in keyed))

    def dealt(side: str, other: str) -> DataFrame:
        rows = keyed[side].join(F.broadcast(busy), "__key", "left")
        number = lambda name: F.coalesce(f"__{name}", F.lit(1))
        own = F.pmod(F.xxhash64(f"{side}_value", f"{side}_ts"), number(side))
        rows = rows.withColumn("__own", own).withColumn("__other", F.explode(F.sequence(F.lit(0).cast("long"), number(other) - 1)))
        blocks = ("__own", "__other") if side == "imp" else ("__other", "__own")
        return rows.withColumn(f"{side}_blocks", F.concat_ws(" ", "__key", *blocks)).select(
            *(c for c in keyed[side].columns if c != "__key"), f"{side}_blocks").repartition(tasks, f"{side}_blocks")

    return dealt("imp", "click"), dealt("click", "imp")


def click_within_join(impressions: DataFrame, clicks: DataFrame, within: str = "1 hour",
                      delay: str = "30 minutes", how: str = "leftOuter") -> DataFrame:
    """Impressions with clicks of the same user and ad no later than ``within``; both sides'
    state expires once the watermark passes the bound, and unmatched impressions are emitted."""
    i = impressions.withWatermark("imp_ts", delay)
    c = clicks.withWatermark("click_ts", delay)
    cond = ((F.col("click_user") == F.col("imp_user")) & (F.col("click_ad") == F.col("imp_ad"))
            & (F.col("click_ts") >= F.col("imp_ts"))
            & (F.col("click_ts") <= F.col("imp_ts") + F.expr(f"INTERVAL {within}")))
    return i.join(c, cond, how)
