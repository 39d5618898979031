"""Inventory and crash tables read from the agency database over JDBC.

The source tables are large, so a read is split into parallel range
queries on a numeric column (``partition_column`` between ``lower`` and
``upper`` in ``num_partitions`` slices) or into explicit ``predicates``
(one query per predicate, e.g. one per month).  Filters written
as plain column comparisons on the result (year, date range, not-null
tests) are pushed into each query's WHERE clause by Spark, so only the
needed rows and columns leave the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.config import CURRENT, ScreeningConfig
from roadrisk.schemas import CRASH_REPORTS, ROAD_SECTIONS


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A database table as a DataFrame, read by parallel queries."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("a partitioned read needs lower, upper and num_partitions")
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower, upperBound=upper,
            numPartitions=num_partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def read_remote_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The result of a query run by the database (its projection and filter
    evaluated there), for joining with tables read elsewhere."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def year_predicates(years: tuple[int, ...]) -> list[str]:
    """One condition for each listed inventory year, and one for all other rows."""
    listed = sorted({int(y) for y in years})
    rest = f"YEAR IS NULL OR YEAR NOT IN ({', '.join(map(str, listed))})"
    return [*(f"YEAR = {y}" for y in listed), rest]


def month_predicates(first: int, last: int) -> list[str]:
    """One condition on DateSK for each month from ``first`` to ``last`` (both yyyymmdd, included)."""
    months = range(first // 10_000 * 12 + first // 100 % 100 - 1, last // 10_000 * 12 + last // 100 % 100)
    starts = [m // 12 * 10_000 + (m % 12 + 1) * 100 for m in months]
    lows, highs = [first, *starts[1:]], [*starts[1:], last + 1]
    return [f"DateSK >= {low} AND DateSK < {high}" for low, high in zip(lows, highs)]


def load_inventory(
    spark: SparkSession,
    url: str,
    *,
    roadway_table: str = "RefRoadwayData",
    crash_table: str = "FactCrash",
    years: tuple[int, ...] | None = None,
    cfg: ScreeningConfig = CURRENT,
    properties: dict[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(road sections, crash reports) for a screening run.

    Sections of every year are read, since crashes take their routes from the
    section of any year that they point at: one query for each of ``years`` (by
    default the screening year and its comparison year) and one for the rest.
    Crash reports of the study period are read with one query a month; the
    not-null intersection test goes into each, the trimmed, case-blind
    intersection test runs in Spark.
    """
    years = years or (cfg.year, cfg.comparison_year)
    roadway = read_database(spark, url, roadway_table, predicates=year_predicates(years), properties=properties)
    months = month_predicates(cfg.first_date, cfg.last_date)
    crashes = read_database(spark, url, crash_table, predicates=months, properties=properties)
    crashes = crashes.filter(F.col("IsIntersection").isNotNull())
    return _typed(roadway, ROAD_SECTIONS), _typed(crashes, CRASH_REPORTS)
