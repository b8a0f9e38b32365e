"""Near-duplicate vectors through lattice hashing.

Random projections to eight dimensions are decoded to the nearest point of the E8
lattice. In each of several tables a vector is at home in its own cell and also
visits the neighbouring cells it is closest to, where it is compared with the
vectors at home there by cosine. What links join becomes a component, and inside a
component all vectors are compared once more, so the number of links is exact even
where a table missed a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from hashlib import blake2b
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import connected_components, save
from eventide.session import ship_code
from eventide.sources.tables import read_table

MIN_COSINE = 0.95
TABLES, VISITS, SCALE = 3, 8, 1.7
#: Vectors at home in one part of a cell or component; larger ones are split into parts.
PART = 4000


@cache
def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: steps to the neighbouring lattice points."""
    found = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            found.append(step)
    found += [np.array(s) for s in product((0.5, -0.5), repeat=8) if np.prod(np.sign(s)) > 0]
    return np.array(found)


def _even(points: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates and an even sum."""
    near = np.round(points)
    rest, row = points - near, np.arange(len(points))
    worst = np.abs(rest).argmax(1)
    odd = near.sum(1) % 2 != 0
    near[row[odd], worst[odd]] += np.where(rest[row, worst] >= 0, 1, -1)[odd]
    return near


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """E8 is the union of the even-sum points and the same shifted by a half."""
    whole, half = _even(points), _even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def _hash(cells: np.ndarray, table: int, size: int) -> np.ndarray:
    mixed = np.full(len(cells), table * 1_000_003 + size, np.uint64)
    for column in (2 * cells).astype(np.int64).view(np.uint64).T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors that have a direction, as bytes, with a digest that equal vectors share."""
    for batch in batches:
        marks, bodies = [], []
        for value in batch.column(1):
            body = None
            if value.is_valid and len(value.values) and not value.values.null_count:
                vector = np.asarray(value.values).astype(np.float64) + 0.0
                if np.isfinite(vector).all() and vector.any():
                    body = vector.tobytes()
            bodies.append(body)
            marks.append(body and blake2b(body, digest_size=16).digest())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.binary()), pa.array(bodies, pa.binary())],
                                         ["id", "mark", "vector"])


def _unit(bodies: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(bodies), np.float64).reshape(len(bodies), -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _cells(batches: Iterator[pa.RecordBatch], visits: int) -> Iterator[pa.RecordBatch]:
    """``cell, home, id, vector`` for the home cell of each table and ``visits`` neighbouring cells."""
    for batch in batches:
        ids, bodies = np.asarray(batch.column("id")), batch.column("vector").to_pylist()
        sizes = np.fromiter(map(len, bodies), np.int64, len(bodies)) // 8
        for size in np.unique(sizes):
            for own in np.array_split(np.flatnonzero(sizes == size), int((sizes == size).sum()) // 2000 + 1):
                if not len(own):
                    continue
                part, unit = pa.array([bodies[i] for i in own], pa.binary()), _unit([bodies[i] for i in own])
                for table in range(TABLES):
                    plane = np.random.default_rng([table, size]).normal(size=(size, 8))
                    if size > 8:
                        plane = np.linalg.qr(plane)[0] * np.sqrt(size / 8)
                    points = unit @ plane * SCALE
                    home = nearest_lattice_point(points)
                    yield _cell_rows(_hash(home, table, size), True, ids[own], part)
                    if visits:
                        steps = _neighbours()
                        nearest = np.argpartition(-(points - home) @ steps.T, visits, 1)[:, :visits]
                        for k in range(visits):
                            yield _cell_rows(_hash(home + steps[nearest[:, k]], table, size), False, ids[own], part)


def _cell_rows(cells, home: bool, ids, vectors) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.full(len(cells), home)), pa.array(ids), vectors],
                                      ["cell", "home", "id", "vector"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with the same first two columns, from sorted input; groups of one row are left out."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        if held and (held[-1].column(0)[0].as_py(), held[-1].column(1)[0].as_py()) != (a[0], b[0]):
            if sum(x.num_rows for x in held) > 1:
                yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *(np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1), len(a)]
        for first, last in zip(cuts, cuts[1:]):
            part = batch.slice(first, last - first)
            if last == len(a):
                held = [*held, part] if first == 0 else [part]
            elif first == 0 and held:
                yield pa.Table.from_batches([*held, part])
                held = []
            elif last - first > 1:
                yield pa.Table.from_batches([part])
    if sum(x.num_rows for x in held) > 1:
        yield pa.Table.from_batches(held)


def _local_links(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Links found in one cell, reduced to one per vector and block of the comparison."""
    for group in _groups(batches):
        home, ids = np.asarray(group["home"]), np.asarray(group["id"])
        if not home.any():
            continue
        unit = _unit(group["vector"].to_pylist())
        for block in np.array_split(np.flatnonzero(home), home.sum() // 500 + 1):
            near = unit @ unit[block].T >= min_cosine
            near &= ids[:, None] != ids[block]
            rows = np.flatnonzero(near.any(1))
            if not len(rows):
                continue
            near, label = near[rows], ids[block]
            while True:  # the smallest id each vector of the block reaches here
                own = np.where(near, label, np.iinfo(np.int64).max).min(1)
                after = np.minimum(label, np.where(near, own[:, None], np.iinfo(np.int64).max).min(0))
                if (after == label).all():
                    break
                label = after
            linked = near.any(0)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([ids[rows], ids[block][linked]])),
                                              pa.array(np.concatenate([own, label[linked]]))], ["a", "b"])


def _count_links(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches):
        home, ids, copies = (np.asarray(group[c]) for c in ("home", "id", "copies"))
        unit = _unit(group["vector"].to_pylist())
        own = np.flatnonzero(home)
        total = np.zeros(len(own), np.int64)
        for block in np.array_split(np.arange(len(ids)), len(ids) // 1000 + 1):
            near = (unit[own] @ unit[block].T >= min_cosine) & (ids[own][:, None] != ids[block])
            total += near @ copies[block]
        yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(total)], ["id", "others"])


def _in_parts(rows: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
    """Split large groups into parts. Every row goes to all parts, so each pair meets; it is at home in one of them at most."""
    large = sizes.where(F.col("n") > PART).select(key, F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(large, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn(
        "home", F.col("home") & (F.col("part") == F.pmod(F.xxhash64("id"), parts))).drop("parts")
    first = [key, "part"]
    return dealt.select(*first, *(c for c in dealt.columns if c not in first)).repartition(*first).sortWithinPartitions(*first)


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 min_cosine: float = MIN_COSINE) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row.

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine`` in
    double precision, copies included; ``component_id`` is the smallest id reachable
    over links and ``kept`` marks the row that has it. Vectors that are null, empty,
    zero or hold null or non-finite numbers, and vectors of different lengths, do not
    link. Ids must be whole numbers; rows with a null id are compared but never linked to.
    """
    ship_code(vectors.sparkSession)
    rows = save(vectors.select(F.col(id_col).cast("long"), vector_col).mapInArrow(
        _usable, "id long, mark binary, vector binary"), "vectors")
    classes = save(rows.where("mark is not null and id is not null").groupBy("mark").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")), "vectors")
    schema = "cell long, home boolean, id long, vector binary"
    single = classes.select("id", "vector")
    sizes = single.mapInArrow(partial(_cells, visits=0), schema).groupBy("cell").agg(F.count("*").alias("n"))
    cells = _in_parts(single.mapInArrow(partial(_cells, visits=VISITS), schema), "cell", sizes)
    links = cells.mapInArrow(partial(_local_links, min_cosine=min_cosine), "a long, b long")
    components = save(connected_components(links, "a", "b"), "vectors")

    members = classes.join(components.withColumnRenamed("node", "id"), "id").select(
        "component", "id", "copies", "vector", F.lit(True).alias("home"))
    sizes = components.groupBy("component").agg(F.count("*").alias("n"))
    others = _in_parts(members, "component", sizes).mapInArrow(
        partial(_count_links, min_cosine=min_cosine), "id long, others long")
    found = classes.select("mark", "id", "copies").join(components.withColumnRenamed("node", "id"), "id", "left").join(
        others, "id", "left").select("mark", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                                     F.coalesce("component", "id").alias("component_id"))
    out = rows.select("id", "mark").join(found, "mark", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), F.when(F.col("id").isNull(), 0).otherwise(
        F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embedding vectors."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
