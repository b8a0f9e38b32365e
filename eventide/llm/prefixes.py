"""Count what conversations share with a trie of their turns.

A node stands for the conversations that start with the same turns. The trie is
built by halving. Sequences are cut at half their depth, the parts again, down to
single turns, all parts of one size at a time. Names then go down: the first half
of a part names where its second half hangs, so both halves are worked on at once
and a conversation of n turns takes log2(n) steps. Totals go up the same way: what
the second half of a part holds is added to every turn of the first half.

A step joins parts with their halves, one to two. So neither a very long
conversation nor an opening that very many share gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import in_order, range_of, range_starts, save
from eventide.session import ship_code
from eventide.sources.tables import read_table

#: Conversation ids in one piece of a node's list of endings.
PIECE = 256
#: Conversations in a row that get their opening from the first of them.
FAMILY = 20
WORD = r"[^\x20\x09-\x0D]+"


def _name(*parts: Column) -> Column:
    """128 bits that stand for the parts."""
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def _half(at: Column | str) -> Column:
    return F.shiftright(at, 1)


def _levels(rows: DataFrame, join_halves, columns: list[str]) -> list[DataFrame]:
    """Parts of 2, 4, 8... turns, each with its halves' ``columns`` as ``left_*`` and ``right_*``, up to whole sequences."""
    levels, deepest = [], rows.agg(F.max("at")).first()[0] or 0
    while deepest:
        first = F.col("at") % 2 == 0
        halves = rows.groupBy("conv", _half("at").alias("at")).agg(
            *(F.max(F.when(first, F.col(c))).alias(f"left_{c}") for c in columns),
            *(F.max(F.when(~first, F.col(c))).alias(f"right_{c}") for c in columns))
        levels.append(save(halves, "halves"))
        rows = levels[-1].select("conv", "at", *join_halves)
        deepest //= 2
    return levels


def _named(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv, at, name`` and more) with ``path``, which names the sequence up to and with each turn."""
    both = F.when(F.col("right_name").isNull(), F.col("left_name")).otherwise(_name(F.col("left_name"), F.col("right_name")))
    levels = _levels(turns, [both.alias("name")], ["name"])
    before = turns.where("at = 0").select("conv", "at", F.lit(b"").alias("before"))
    for halves in reversed(levels):
        first = F.struct((F.col("at") * 2).alias("at"), "before")
        second = F.struct((F.col("at") * 2 + 1).alias("at"), _name(F.col("before"), F.col("left_name")).alias("before"))
        parts = F.when(F.col("right_name").isNull(), F.array(first)).otherwise(F.array(first, second))
        before = halves.join(before, ["conv", "at"]).select("conv", F.explode(parts).alias("part")).select("conv", "part.*")
    return save(turns.join(before, ["conv", "at"]).withColumn("path", _name(F.col("before"), F.col("name"))).drop("before", "name"), "paths")


def _onward(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``conv, at`` and ``columns``, each summed from that turn to the end of its conversation."""
    levels = _levels(rows, [(F.col(f"left_{c}") + F.coalesce(f"right_{c}", F.lit(0))).alias(c) for c in columns], columns)
    after = rows.where("at = 0").select("conv", "at", *(F.lit(0).cast("long").alias(f"after_{c}") for c in columns))
    for halves in reversed(levels):
        first = F.struct((F.col("at") * 2).alias("at"), *(
            (F.col(f"after_{c}") + F.coalesce(f"right_{c}", F.lit(0))).alias(f"after_{c}") for c in columns))
        second = F.struct((F.col("at") * 2 + 1).alias("at"), *(f"after_{c}" for c in columns))
        parts = F.when(F.col(f"right_{columns[0]}").isNull(), F.array(first)).otherwise(F.array(first, second))
        after = halves.join(after, ["conv", "at"]).select("conv", F.explode(parts).alias("part")).select("conv", "part.*")
    return rows.join(after, ["conv", "at"]).select("conv", "at", *((F.col(c) + F.col(f"after_{c}")).alias(c) for c in columns))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each path, whose pieces come one after the other."""
    path, digest = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch["path"].to_pylist(), batch["ids"].to_pylist()):
            if own == path:
                digest.update(b"," + ids.encode())
                continue
            if path is not None:
                done.append((path, digest.hexdigest()))
            path, digest = own, hashlib.sha256(ids.encode())
        yield pa.record_batch([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["path", "ends"])
    if path is not None:
        yield pa.record_batch([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], ["path", "ends"])


def _ends(rows: DataFrame) -> DataFrame:
    """``path, ends``: SHA-256 of the ids of the conversations that end at each node, in ascending order.

    Ids are joined in short pieces first, so a node where very many end is read piece by piece.
    """
    pieces = rows.where("last").groupBy("path", F.floor(F.col("conv") / PIECE).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"))
    return pieces.repartition("path").sortWithinPartitions("path", "piece").select("path", "ids").mapInArrow(
        _digests, "path binary, ends string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie of sequences, one row for each node.

    ``turns`` has ``conv`` (long), ``at`` (0 for the root, which every sequence has,
    then 1, 2, ...), ``name`` (binary, equal for equal turns), ``words`` and ``last``
    (true at the end of a sequence). Returned: ``conv_id`` (smallest sequence through
    the node), ``depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens``
    (words that all but one sequence need not hold again, over the node's subtree) and
    ``ends_sha256``. No turns give no nodes.
    """
    ship_code(turns.sparkSession)
    rows = _named(turns)
    nodes = save(rows.groupBy("path").agg(
        F.min("conv").alias("conv"), F.first("at").alias("at"), F.count("*").alias("n_convs"), F.first("words").alias("words"),
        F.count_if("last").alias("n_ends")), "nodes")
    own = nodes.select("conv", "at", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    held = save(rows.join(own, ["conv", "at"], "left").select(
        "conv", "at", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("leaves", "saved"))), "held")
    totals = rows.select("conv", "at", "path").join(_onward(held, ["leaves", "saved"]), ["conv", "at"]).groupBy("path").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    above = rows.select("conv", (F.col("at") + 1).alias("at"), F.col("path").alias("above"))
    linked = save(nodes.select("path", "conv", "at").join(above, ["conv", "at"]).select("path", "above"), "parents")
    children = linked.groupBy(F.col("above").alias("path")).agg(F.count("*").alias("n_children"))
    parents = save(linked.join(nodes.select(F.col("path").alias("above"), F.col("conv").alias("parent")), "above").select("path", "parent"), "parents")
    whole = nodes.join(totals, "path").join(children, "path", "left").join(parents, "path", "left").join(_ends(rows), "path", "left")
    return whole.select(
        F.col("conv").alias("conv_id"), F.col("at").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def with_shared_openings(conversations: DataFrame) -> DataFrame:
    """Turns for :func:`prefix_trie` after conversations took over the opening of their family's first one.

    ``conversations`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn``
    (null first), then role and text; null roles and texts count as empty; rows
    without ``conv_id`` belong to no conversation. The first 0 to 3 turns, a number
    drawn from the id, are replaced by as many of conversation
    ``conv_id - conv_id % 20``, or by fewer if it is shorter or absent.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    given = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), F.col("turn").alias("turn"), text("role").alias("role"), text("text").alias("text"))
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    turns = in_order(given.withColumn("copy", F.monotonically_increasing_id()), [*order, F.col("copy")], "turns", "conv", _name(
        F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")).alias("name"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    starts = save(range_starts(turns, "conv"), "starts")
    sizes = starts.select("conv", "total").distinct()
    opening = F.crc32(F.col("conv").cast("string").cast("binary")) % 4
    first = F.col("conv") - F.col("conv") % FAMILY
    taken = F.least("opening", F.coalesce("size", F.lit(0)))
    convs = save(sizes.withColumn("opening", opening).withColumn("first", first).join(
        sizes.select(F.col("conv").alias("first"), F.col("total").alias("size")), "first", "left").select(
        "conv", "first", "opening", taken.alias("taken"), (taken + F.greatest(F.col("total") - F.col("opening"), F.lit(0))).alias("depth")), "sequences")

    placed = turns.withColumn("range", range_of("at")).join(starts.join(convs, "conv").drop("total"), ["conv", "range"]).withColumn(
        "no", F.col("at") - F.col("start") + 1)
    own = placed.where("no > opening").select("conv", (F.col("no") - F.col("opening") + F.col("taken")).alias("at"), "name", "words", "depth")
    heads = placed.where("no <= 3").select(F.col("conv").alias("first"), F.col("no").alias("at"), "name", "words")
    shared = convs.join(heads, "first").where("at <= taken").select("conv", "at", "name", "words", "depth")
    root = convs.select("conv", F.lit(0).cast("long").alias("at"), F.lit(b"").alias("name"), F.lit(0).alias("words"), "depth")
    return save(root.union(shared).union(own).select("conv", "at", "name", "words", (F.col("at") == F.col("depth")).alias("last")), "turns")


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations, with what storing shared openings once saves."""
    return prefix_trie(with_shared_openings(read_table(spark, data_dir, "conversations")))
