"""Tokenizers and analyzers as column expressions.

All of them stay inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Maximal runs of Unicode letters and digits: the search analyzer's term pattern.
TERM_PATTERN = r"[\p{L}\p{N}]+"
# ASCII non-word characters, as Java's \W (accented letters count as separators).
NON_WORD = r"\W+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def analyze(c) -> Column:
    """Lower-case, then keep maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TERM_PATTERN), 0)


def split_spaces(c) -> Column:
    """Split at every single space; empty pieces (adjacent spaces) are words too."""
    return F.split(_col(c), " ", -1)


def split_whitespace(c) -> Column:
    """Lower-case and split at every single white-space character.

    Empty pieces count, except at the end: white space alone gives none, an empty text one.
    """
    text = F.lower(_col(c))
    bare = F.rtrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when((bare == "") & (text != ""), F.array().cast("array<string>")).otherwise(F.split(bare, r"\s", -1))


def split_non_word(c) -> Column:
    """Split at runs of ASCII non-word characters the way a Java ``split`` does.

    Trailing empty pieces go, a leading empty piece stays, an empty text gives one
    empty piece and a text made only of separators gives none.
    """
    col = _col(c)
    stripped = F.regexp_replace(col, r"\W+$", "")
    return (F.when(col.rlike(r"^\W+$"), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, NON_WORD, -1)))


def word_tokens(c) -> Column:
    """Lower-case, split at runs of non-word characters and drop empty tokens."""
    return F.filter(F.split(F.lower(_col(c)), NON_WORD, -1), lambda t: t != "")


def clean_terms(c) -> Column:
    """Normalise a curated term: trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))
