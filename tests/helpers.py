"""Comparison helpers for query results."""

from __future__ import annotations

import datetime
import math

import duckdb


def normalise(value):
    """A sortable, comparable form of a result value; doubles to 9 significant digits."""
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (2, float(f"{value:.9g}"))
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (5, value.isoformat())
    if isinstance(value, (list, tuple)):
        return (3, tuple(normalise(v) for v in value))
    if hasattr(value, "tolist"):
        return normalise(value.tolist())
    if isinstance(value, bool):
        return (6, value)
    return (4, str(value))


def canonical(rows) -> list[tuple]:
    return sorted(tuple(normalise(v) for v in row) for row in rows)


def duckdb_tables(folder: str, tables) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
