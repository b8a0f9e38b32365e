"""Bulk loading of an account index from action / document line pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.jsonx import is_json_object, strip_white
from eventide.operators.ordered import next_row

# Text fields read from each account document.
ACCOUNT_FIELDS = ["account_number", "balance", "firstname", "lastname", "age", "gender", "address",
                  "employer", "email", "city", "state"]
NUMERIC_FIELDS = ["account_number", "balance", "age"]
DOC_SCHEMA = ", ".join(f"{f} string" for f in ACCOUNT_FIELDS)


def _action_id(line: Column) -> Column:
    return F.coalesce(F.get_json_object(line, "$.index._id"), F.get_json_object(line, "$.create._id"))


def _action_kind(line: Column) -> Column:
    keys = F.json_object_keys(line)
    only = F.when(F.size(keys) == 1, keys[0])
    kind = F.when(only.isin("index", "create"), only)
    has_id = _action_id(line)
    return F.when(kind.isNotNull() & has_id.isNotNull() & is_json_object(line), kind)


def bulk_actions(lines: DataFrame) -> DataFrame:
    """Each action with its document and whether it applies.

    Blank lines are skipped. An action line is a JSON object whose only key is
    ``index`` or ``create`` holding ``_id``; its document is the next non-blank
    line of the same file, and the action fails when that line is missing, is an
    action itself or is not a JSON object.
    """
    text = lines.where(strip_white(F.col("line")) != "").select("file_id", "line_no", "line")
    text = text.withColumn("kind", _action_kind(F.col("line")))
    with_next = next_row(text, ["file_id"], "line_no", ["line", "kind"])
    actions = with_next.where(F.col("kind").isNotNull())
    doc_ok = F.col("next_line").isNotNull() & F.col("next_kind").isNull() & is_json_object(F.col("next_line"))
    return actions.select(
        "file_id", "line_no", "kind",
        _action_id(F.col("line")).alias("doc_id"),
        F.when(doc_ok, F.col("next_line")).alias("doc"),
        doc_ok.alias("has_doc"))


def bulk_load(lines: DataFrame, actions: DataFrame | None = None) -> DataFrame:
    """The index after applying all actions in file and line order.

    ``index`` stores or replaces, ``create`` stores only a new id. Ids are never
    deleted, so an id's stored document is the one of its last ``index`` action,
    or of its first action when it has no ``index``; one aggregate per id finds
    both without sorting an id's actions in one place.
    """
    acts = (actions if actions is not None else bulk_actions(lines)).where("has_doc")
    order = F.struct("file_id", "line_no")
    per_id = acts.groupBy("doc_id").agg(
        F.min_by("doc", order).alias("first_doc"),
        F.max_by(F.when(F.col("kind") == "index", F.col("doc")), F.when(F.col("kind") == "index", order)).alias("last_index"))
    docs = per_id.select("doc_id", F.from_json(F.coalesce("last_index", "first_doc"), DOC_SCHEMA).alias("d"))
    return docs.select("doc_id", *[(F.col(f"d.{f}").try_cast("bigint") if f in NUMERIC_FIELDS else F.col(f"d.{f}")).alias(f)
                                   for f in ACCOUNT_FIELDS])


def bulk_report(lines: DataFrame, actions: DataFrame | None = None) -> DataFrame:
    """Documents held and actions that failed (no valid document, or create of a known id)."""
    acts = actions if actions is not None else bulk_actions(lines)
    order = F.struct("file_id", "line_no")
    first = acts.where("has_doc").groupBy("doc_id").agg(F.min(order).alias("first"))
    tagged = acts.join(first, "doc_id", "left")
    failed = (~F.col("has_doc")) | ((F.col("kind") == "create") & (order > F.col("first")))
    return tagged.agg(F.count_distinct(F.when(F.col("has_doc"), F.col("doc_id"))).alias("n_docs"),
                      F.count_if(failed).alias("n_failed_actions"), F.count(F.lit(1)).alias("n_actions"))
