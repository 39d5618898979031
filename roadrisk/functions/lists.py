"""String-set columns: sorted distinct arrays, and JSON text at the edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_element(c: str | Column, strip_quotes: bool = False) -> Column:
    """NULL becomes '' (as string concatenation treats it); optionally drop '"'."""
    col = F.col(c) if isinstance(c, str) else c
    out = F.coalesce(col, F.lit(""))
    if strip_quotes:
        out = F.replace(out, F.lit('"'), F.lit(""))
    return out


def sorted_distinct(c: str | Column, strip_quotes: bool = False) -> Column:
    """Aggregate: the distinct elements of a group, sorted in binary order, never cut."""
    return F.array_sort(F.collect_set(list_element(c, strip_quotes)))


def encode_list(c: str | Column) -> Column:
    """Render an array of strings as JSON text, e.g. ["","OAK A"]."""
    return F.to_json(F.col(c) if isinstance(c, str) else c)


def explode_list(c: str | Column) -> Column:
    """Generator: one row per element of a JSON array text column."""
    col = F.col(c) if isinstance(c, str) else c
    return F.explode(F.from_json(col, "array<string>"))
