"""Captured server-sent-event feeds: event blocks to JSON post objects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from eventide.functions.jsonx import is_json_object, strip_white
from eventide.functions.times import parse_iso_instant
from eventide.operators.ordered import last_before
from eventide.operators.posts import POST_SCHEMA
from eventide.streaming.changes import latest_rows

#: Decides between changes of one post: a deletion, whenever it came, then the latest capture.
POST_ORDER = ("deleted", "captured_at", "capture_id", "line_no")


def classify_feed_lines(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Trimmed lines that matter: ``event:`` lines set a type, ``data:`` lines carry payloads.

    Blank lines and ``:`` keep-alives are dropped first. Columns in ``carry`` stay.
    """
    t = lines.select("capture_id", "line_no", *carry, strip_white(F.col("line")).alias("t"))
    t = t.where((F.col("t") != "") & ~F.col("t").startswith(":"))
    return t.select("capture_id", "line_no", *carry,
                    F.when(F.col("t").startswith("event:"), strip_white(F.expr("substring(t, 7)"))).alias("set_type"),
                    F.when(F.col("t").startswith("data:"), strip_white(F.expr("substring(t, 6)"))).alias("payload"),
                    F.col("t").startswith("data:").alias("is_data"))


def extract_feed(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Data lines with their capture's current event type and whether the payload is a JSON object."""
    c = classify_feed_lines(lines, carry)
    typed = last_before(c, ["capture_id"], "line_no", "set_type", "event_type")
    data = typed.where("is_data")
    return data.select("capture_id", "line_no", *carry, "event_type", "payload", is_json_object(F.col("payload")).alias("kept"))


def post_changes(lines: DataFrame) -> DataFrame:
    """What captured lines change: for each post id its deletion or else its latest version.

    A ``delete`` event names an id by a bare number; any other event with an object that has an ``id`` is a version.
    """
    data = extract_feed(lines, carry=["captured_at"])
    deletes = F.coalesce(F.col("event_type") == "delete", F.lit(False))
    number = F.col("payload").rlike(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z")
    post = F.when(~deletes & F.col("kept"), F.from_json("payload", POST_SCHEMA))
    rows = data.withColumns({"post": post, "deleted": deletes & number}).select(
        F.when(F.col("deleted"), F.col("payload")).otherwise(F.col("post.id")).alias("id"), F.col("post.account.acct").alias("account"),
        parse_iso_instant("post.created_at").alias("created_at"), F.col("post.content").alias("content"),
        "captured_at", "deleted", "capture_id", "line_no")
    return latest_rows(rows.where(F.col("id").isNotNull()), ["id"], POST_ORDER)
