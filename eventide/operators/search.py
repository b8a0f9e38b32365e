"""Search and ranking over an indexed table: term, phrase, boolean, range, relevance, fuzzy."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.text import analyze
from eventide.operators.relational import attach_row, top_ranked

BM25_K1 = 1.2
BM25_B = 0.75


def query_terms(text: str) -> list[str]:
    """The analysed terms of a query string (same analyzer as the documents)."""
    import regex
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


def match_any(field: str, text: str) -> Column:
    """True when the field holds at least one analysed query term; null field gives false."""
    terms = query_terms(text)
    if not terms:
        return F.lit(False)
    arr = F.array(*[F.lit(t) for t in sorted(set(terms))])
    return F.coalesce(F.arrays_overlap(analyze(field), arr), F.lit(False))


def match_phrase(field: str, text: str) -> Column:
    """True when the field's terms contain the query's terms adjacent and in order."""
    terms = query_terms(text)
    if not terms:
        return F.lit(False)
    joined = F.concat(F.lit(" "), F.array_join(analyze(field), " "), F.lit(" "))
    return F.coalesce(joined.contains(" " + " ".join(terms) + " "), F.lit(False))


def in_range(field: str, gte=None, lte=None) -> Column:
    """Inclusive range test; a null field is false."""
    c = F.col(field)
    cond = F.lit(True)
    if gte is not None:
        cond = cond & (c >= gte)
    if lte is not None:
        cond = cond & (c <= lte)
    return F.coalesce(cond, F.lit(False))


def bool_query(must: Sequence[Column] = (), should: Sequence[Column] = (), must_not: Sequence[Column] = (),
               filter: Sequence[Column] = ()) -> Column:
    """Boolean combination: every must and filter clause true, no must_not clause true,
    and, without must or filter clauses, at least one should clause true.
    Unknown (null) clauses count as false."""
    def t(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))
    cond = F.lit(True)
    for c in [*must, *filter]:
        cond = cond & t(c)
    for c in must_not:
        cond = cond & ~t(c)
    if not must and not filter and should:
        any_should = F.lit(False)
        for c in should:
            any_should = any_should | t(c)
        cond = cond & any_should
    return cond


def _equals(term: str):
    return lambda x: x == F.lit(term)


def term_doc_counts(docs: DataFrame, field: str) -> DataFrame:
    """Documents holding each analysed term (each document counted once per term)."""
    terms = docs.select(F.explode(F.array_distinct(analyze(field))).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))


def bm25_rank(docs: DataFrame, id_col: str, field: str, text: str, size: int = 10) -> DataFrame:
    """Top documents by BM25 relevance to a query (k1 = 1.2, b = 0.75).

    Collection statistics (N, average length, and document frequency of the few
    query terms) are one small aggregate. Each document then scores in place from
    its own token array: no postings shuffle and no per-term join. Scores are
    rounded to 6 decimals; ties go to the smaller id.
    """
    terms = sorted(set(query_terms(text)))
    schema = f"rank int, {id_col} string, score double"
    if not terms:
        return docs.sparkSession.createDataFrame([], schema)
    tok = docs.select(F.col(id_col).cast("string").alias(id_col), F.coalesce(analyze(field), F.array().cast("array<string>")).alias("tok"))
    stats = tok.agg(F.count(F.lit(1)).alias("N"), F.avg(F.size("tok")).alias("avg_len"),
                    *[F.count_if(F.array_contains("tok", t)).alias(f"df{i}") for i, t in enumerate(terms)])
    scored = attach_row(tok, stats)
    length = F.size("tok")
    score = F.lit(0.0)
    matched = F.lit(False)
    for i, t in enumerate(terms):
        tf = F.size(F.filter("tok", _equals(t))).cast("double")
        df_t = F.col(f"df{i}")
        idf = F.log(1 + (F.col("N") - df_t + 0.5) / (df_t + 0.5))
        norm = tf + BM25_K1 * (1 - BM25_B + BM25_B * length / F.col("avg_len"))
        score = score + F.when(tf > 0, idf * tf * (BM25_K1 + 1) / norm).otherwise(0.0)
        matched = matched | (tf > 0)
    hits = scored.where(matched).select(id_col, F.round(score, 6).alias("score"))
    return top_ranked(hits, size, [F.col("score").desc(), F.col(id_col)]).select("rank", id_col, "score")


def _within(token: Column, term: str, edits: int) -> Column:
    """Whether a token is within ``edits`` Levenshtein edits of ``term``.

    Cut into one part more than there are edits, a token that close keeps a part
    unchanged, which the term then holds. Only tokens of about the same length with such
    a part have their distance computed.
    """
    size, parts = F.length(token), edits + 1
    cut = lambda i: F.floor(size * i / parts).cast("int")
    near = F.abs(size - len(term)) <= edits
    shared = reduce(or_, (F.lit(term).contains(F.substring(token, cut(i) + 1, cut(i + 1) - cut(i))) for i in range(parts)))
    return near & shared & (F.levenshtein(token, F.lit(term), edits) >= 0)


def fuzzy_matches(docs: DataFrame, id_col: str, field: str, term: str, edits: int = 2) -> DataFrame:
    """Documents with a token within ``edits`` Levenshtein edits of ``term``, and those tokens (``matched``).

    Each document is judged on its own, so nothing is shuffled.
    """
    tokens = F.array_distinct(analyze(field))
    matched = F.array_sort(F.filter(tokens, lambda t: _within(t, term.lower(), edits)))
    return docs.select(id_col, matched.alias("matched")).where(F.size("matched") > 0)
