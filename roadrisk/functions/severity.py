"""Crash severity codes and the indicator columns built from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity code and the count column it feeds, in severity order.
SEVERITY_CODES = (
    ("100", "Fatal"),
    ("101", "Serious"),
    ("102", "Minor"),
    ("103", "Possible"),
    ("104", "PDO"),
)
SEVERITY_COLUMNS = [name for _, name in SEVERITY_CODES]
COUNT_COLUMNS = SEVERITY_COLUMNS + ["TotalCrashes"]


def severity_flags(code: str | Column = "CrashSeverityCode") -> list[Column]:
    """Five 0/1 columns; a code that is not exactly one of the five gives zeros."""
    c = F.col(code) if isinstance(code, str) else code
    return [F.when(c == value, 1).otherwise(0).alias(name) for value, name in SEVERITY_CODES]


def severity_sums(prefix: str = "") -> list[Column]:
    """Sums of the five flag columns, named as the flags (bigint)."""
    return [F.sum(F.col(f"{prefix}{name}")).cast("bigint").alias(name) for name in SEVERITY_COLUMNS]


def total_crashes() -> Column:
    total = F.col(SEVERITY_COLUMNS[0])
    for name in SEVERITY_COLUMNS[1:]:
        total = total + F.col(name)
    return total.cast("bigint").alias("TotalCrashes")
