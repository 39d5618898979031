"""The JDBC reader's argument checks and conditions (reading itself needs a database server)."""

from __future__ import annotations

import duckdb
import pytest

from roadrisk.sources.database import month_predicates, read_database, year_predicates


def test_partitioned_read_needs_bounds_and_partitions(spark):
    with pytest.raises(ValueError):
        read_database(spark, "jdbc:none://nowhere", "FactCrash", partition_column="DateSK", lower=1)
    with pytest.raises(ValueError):
        read_database(spark, "jdbc:none://nowhere", "FactCrash", partition_column="DateSK", lower=1, upper=2)


def matches(column, values, predicates):
    """How many of the conditions hold for each value."""
    hits = " + ".join(f"CASE WHEN {p} THEN 1 ELSE 0 END" for p in predicates)
    rows = ", ".join(f"({'NULL' if v is None else v})" for v in values)
    return dict(duckdb.sql(f"SELECT {column}, {hits} FROM (VALUES {rows}) AS t({column})").fetchall())


@pytest.mark.parametrize("first, last", [(20180101, 20221231), (20191215, 20200302), (20200229, 20200229), (20210131, 20210201)])
def test_each_day_of_the_period_is_read_once(first, last):
    days = [y * 10_000 + m * 100 + d for y in range(2017, 2024) for m in range(1, 13) for d in range(1, 32)]
    assert matches("DateSK", days, month_predicates(first, last)) == {d: int(first <= d <= last) for d in days}


def test_sections_of_every_year_are_read_once():
    years = [2010, 2020, 2021, 2022, 2023, None]
    assert matches("YEAR", years, year_predicates((2022, 2021, 2022))) == dict.fromkeys(years, 1)
