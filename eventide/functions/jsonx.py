"""JSON helpers for record payloads."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def is_json_object(c) -> Column:
    """True when the whole text is one JSON object (not an array, a number, broken JSON or an object with more after it)."""
    col = F.col(c) if isinstance(c, str) else c
    alone = F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(col).isNotNull() & alone & F.try_parse_json(col).isNotNull(), F.lit(False))


def strip_white(c) -> Column:
    """Text without white space of any kind at either end."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def utf8(c) -> Column:
    """Binary payload decoded as UTF-8 text; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.decode(col, "UTF-8")
