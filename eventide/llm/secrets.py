"""Find secrets in texts, and credentials that come in parts.

Some findings stand by themselves: an assigned secret, an access key, a long
hexadecimal run. Others are weak: a user name, an address with a scheme, a mixed
run of characters. A weak one is reported only if a part that completes it stands
close by in the same document: names need a secret, secrets need a name or an
address, addresses need a secret. Parts meet through an interval join whose key is
the document and a stretch of text, so a long document is split over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import save
from eventide.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed: pattern, the group whose
#: length counts, and that length.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK = {
    "name": (r"""(?i)\b(?:user(?:_?name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._+-]+""", 0, 6),
    "address": (r"""(?i)\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""", 0, 8),
    "value": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]+={0,2}", 0, 16),
}
ROLES = {"assign": "secret", "hex": "secret", "value": "secret", "access": "name", "name": "name", "address": "address"}
#: Roles that complete a weak finding.
COMPLETED_BY = {"name": ["secret"], "value": ["name", "address"], "address": ["secret"]}
#: Code points between the parts of one credential.
REACH = 200
#: Any of these must occur for a text to hold a finding.
HINTS = r"(?i)password|passwd|secret|token|api_?key|akia|[0-9a-f]{24}|://|user|login|account|client_?id|access_?key"


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """Every match of one kind: its number, the text before it since the last match, its length and the group's."""
    sizes = [F.transform(part, F.length) for part in (
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))]
    zipped = F.arrays_zip(*(size.alias(name) for size, name in zip(sizes, ("gap", "size", "part"))))
    return F.transform(zipped, lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), m["gap"].alias("gap"),
                                                     m["size"].alias("size"), m["part"].alias("part")))


def _spans(docs: DataFrame) -> DataFrame:
    """``id, key, kind, start, stop`` of strong and weak matches that are long enough."""
    kinds = {**STRONG, **WEAK}
    matches = F.concat(*(_matches(F.col("text"), kind, p, g) for kind, (p, g, _) in kinds.items()))
    found = docs.where(F.col("text").rlike(HINTS)).dropDuplicates(["id", "key"]).select(
        "id", "key", F.explode(matches).alias("m")).select("id", "key", "m.*").where("size is not null")
    before = "sum(gap + size) over (partition by id, key, kind order by i)"
    enough = F.create_map(*(F.lit(x) for kind, (_, _, least) in kinds.items() for x in (kind, least)))
    return found.withColumn("stop", F.expr(before)).where(F.col("part") >= enough[F.col("kind")]).select(
        "id", "key", "kind", (F.col("stop") - F.col("size")).alias("start"), "stop")


def _completed(spans: DataFrame) -> DataFrame:
    """Weak spans near a part that completes them and not inside a strong finding."""
    stretch = lambda c: F.floor(c / REACH)
    roles = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    parts = spans.select(F.col("id").alias("_id"), F.col("key").alias("_key"), roles[F.col("kind")].alias("role"),
                         F.col("kind").isin(*STRONG).alias("strong"), F.col("start").alias("a"), F.col("stop").alias("b"),
                         F.explode(F.sequence(stretch(F.col("start") - REACH), stretch(F.col("stop") + REACH))).alias("_at"))
    needs = F.create_map(*(x for kind, by in COMPLETED_BY.items() for x in (F.lit(kind), F.array(*map(F.lit, by)))))
    weak = spans.where(F.col("kind").isin(*WEAK)).withColumn("at", F.explode(
        F.array_distinct(F.array(stretch(F.col("start")), stretch(F.col("stop"))))))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")) & (F.col("at") == F.col("_at"))
    between = F.greatest(F.col("a") - F.col("stop"), F.col("start") - F.col("b"))
    near = weak.join(parts, same & F.array_contains(needs[F.col("kind")], F.col("role")) & between.between(0, REACH), "left_semi")
    free = near.join(parts, same & F.col("strong") & (between < 0), "left_anti")
    return free.drop("at").distinct()


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_<kind>..., strong, spans`` for every row.

    ``strong`` and ``spans`` list ``kind:start:stop`` in code points, the stop
    exclusive, ordered by start and kind: the strong findings alone, and with the weak
    ones that have a complement. Null and empty texts have none. Rows with equal id
    and text get equal results.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.xxhash64(text_col), F.lit(0)).alias("key"),
                       F.col(text_col).alias("text"))
    spans = save(_spans(rows), "secrets")
    reported = spans.where(F.col("kind").isin(*STRONG)).union(_completed(spans))
    rank = F.create_map(*(F.lit(x) for i, kind in enumerate([*STRONG, *WEAK]) for x in (kind, i)))
    listed = reported.groupBy("id", "key").agg(
        F.array_sort(F.collect_list(F.struct("start", rank[F.col("kind")].alias("rank"), "kind", "stop"))).alias("all"),
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in [*STRONG, *WEAK]))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    listed = listed.select(F.col("id").alias("_id"), F.col("key").alias("_key"), *(f"n_{kind}" for kind in [*STRONG, *WEAK]),
                           text(F.filter("all", lambda s: s["rank"] < len(STRONG))).alias("strong"), text("all").alias("spans"))
    joined = rows.drop("text").join(listed, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
    return joined.select(F.col("id").alias(id_col), *(F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}")
                                                      for kind in [*STRONG, *WEAK]),
                         *(F.coalesce(c, F.lit("")).alias(c) for c in ("strong", "spans")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts, a digest of the strong findings, and every span."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(F.col("strong").cast("binary"), 256).alias("base_sha256"), "spans")
