"""Reference SQL that states what a query returns, for tests.

Each statement is a ``<query>.sql`` file beside the module that implements
the query, written for DuckDB over the input tables registered as views
under their own names.  A statement may use another query's result by its name
in braces: ``FROM {collapse_segments}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql_names() -> list[str]:
    return sorted(_files())


def reference_sql(name: str) -> str:
    files = _files()
    if name not in files:
        raise KeyError(f"no reference SQL for {name!r}")
    return re.sub(r"\{(\w+)\}", lambda m: f"(\n{reference_sql(m[1])})", files[name].read_text())
