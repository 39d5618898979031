"""Data-quality diagnostics: short segments, audits, profiles and constraints.

Each diagnostic is a side output: it returns a small report DataFrame and
never stops a run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadrisk.config import CURRENT, FEET_50_MILES, FEET_150_MILES


def short_segments(segments: DataFrame, max_miles: float = FEET_150_MILES, band_miles: float = FEET_50_MILES) -> DataFrame:
    """Segments no longer than ``max_miles`` (zero length included), with a length band."""
    L = F.col("SegmentLength")
    kept = segments.filter(L <= max_miles)
    return kept.withColumn("LengthBand", F.when(L <= band_miles, F.lit("50ft")).otherwise(F.lit("150ft")))


def short_segment_share(segments: DataFrame, thresholds: dict[int, float] | None = None) -> DataFrame:
    """Count and share of segments at most each threshold long (one pass)."""
    thresholds = thresholds or {50: FEET_50_MILES, 150: FEET_150_MILES}
    aggs = [F.count(F.lit(1)).alias("Total")] + [
        F.count_if(F.col("SegmentLength") <= miles).alias(f"s{feet}") for feet, miles in thresholds.items()
    ]
    row = segments.agg(*aggs)
    parts = [
        row.select(
            F.lit(feet).cast("int").alias("MaxFeet"),
            F.col(f"s{feet}").cast("bigint").alias("Short"),
            F.col("Total").cast("bigint").alias("Total"),
        )
        for feet in thresholds
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("Share", F.try_divide(F.col("Short").cast("double"), F.col("Total").cast("double")))


def short_segment_flags(segments: DataFrame, max_miles: float = FEET_50_MILES) -> DataFrame:
    """BEHIND / FORWARD: a segment of at most ``max_miles`` touching that neighbour.

    Neighbours are all segments of the route in milepost order; class and
    traffic are ignored and nothing is merged.  Returns only short segments.
    """
    order = [
        F.col("BeginLogMile").asc_nulls_first(), F.col("EndLogMile").asc_nulls_first(), F.col("HWYSectionsSK").asc()
    ]
    short = F.col("SegmentLength") <= max_miles

    def flags(prev_end: Column, next_begin: Column) -> dict[str, Column]:
        return {
            "Behind": F.coalesce(short & (prev_end == F.col("BeginLogMile")), F.lit(False)),
            "Forward": F.coalesce(short & (next_begin == F.col("EndLogMile")), F.lit(False)),
        }

    w = Window.partitionBy("LRSID").orderBy(*order)
    flagged = segments.repartition("LRSID").withColumns(flags(F.lag("EndLogMile").over(w), F.lead("BeginLogMile").over(w)))
    b, f = F.col("Behind"), F.col("Forward")
    flagged = flagged.withColumn(
        "SegPos", F.when(~b & f, F.lit("START")).when(b & ~f, F.lit("END")).otherwise(F.lit(""))
    )
    return flagged.filter(short)


def _claimed_pairs(current: DataFrame, column: str) -> DataFrame:
    return current.select("LRSID", column).filter(F.col("LRSID").isNotNull() & F.col(column).isNotNull()).distinct()


def audit_values(current: DataFrame, comparison: DataFrame, column: str) -> DataFrame:
    """(route, value) pairs claimed by ``current`` that ``comparison`` never has
    for that route (anti join, exact text)."""
    seen = comparison.select("LRSID", column).filter(F.col(column).isNotNull()).distinct()
    return _claimed_pairs(current, column).join(seen, ["LRSID", column], "left_anti")


def audit_districts(current: DataFrame, comparison: DataFrame) -> DataFrame:
    return audit_values(current, comparison, "DOTDDistrict")


def audit_parishes(current: DataFrame, comparison: DataFrame) -> DataFrame:
    return audit_values(current, comparison, "ParishCode")


PROFILE_SCHEMA = StructType(
    [
        StructField("TableName", StringType()),
        StructField("ColumnName", StringType()),
        StructField("Position", LongType()),
        StructField("DataType", StringType()),
        StructField("NonNull", LongType()),
        StructField("Rows", LongType()),
    ]
)


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Type and non-null count of every column, in one aggregate pass.

    NaN is a value, so it counts as not null.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)]
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("ColumnName"),
            F.lit(i + 1).alias("Position"),
            F.lit(f.dataType.simpleString()).alias("DataType"),
            F.col(f"_c{i}").cast("bigint").alias("NonNull"),
        )
        for i, f in enumerate(fields)
    ]
    exploded = counts.select(F.col("_rows").cast("bigint").alias("Rows"), F.explode(F.array(*entries)).alias("e"))
    return exploded.select(
        F.lit(table).alias("TableName"),
        "e.ColumnName",
        F.col("e.Position").cast("int").alias("Position"),
        "e.DataType",
        "e.NonNull",
        "Rows",
    )


def _check_rows(table: str, checks: DataFrame, names: list[str]) -> DataFrame:
    """One row of aggregates -> one row per check."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("CheckName"), F.col(n).cast("bigint").alias("Violations")) for n in names])
    )
    return checks.select(F.col("_rows").cast("bigint").alias("Rows"), stacked.alias("c")).select(
        F.lit(table).alias("TableName"),
        "c.CheckName",
        F.coalesce(F.col("c.Violations"), F.lit(0)).cast("bigint").alias("Violations"),
        F.coalesce(F.col("Rows"), F.lit(0)).cast("bigint").alias("Rows"),
    )


def _per_key_checks(df: DataFrame, key: str, tests: dict[str, object], repeat_name: str) -> DataFrame:
    """Count rows failing each test, plus rows whose ``key`` occurs more than once.

    Grouping by the key first (combined map-side) counts repeats in the same
    pass, without a self join and without gathering a repeated key.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(test).alias(name) for name, test in tests.items()]
    )
    repeated = F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    return per_key.agg(
        F.sum("_n").alias("_rows"),
        *[F.sum(name).alias(name) for name in tests],
        F.sum(repeated).alias(repeat_name),
    )


def check_constraints(roadway: DataFrame, crashes: DataFrame) -> DataFrame:
    """NOT NULL, width, order and key violations of the inventory and crash tables."""
    lrsid = F.col("LRSID")
    road = _per_key_checks(
        roadway,
        "HWYSectionsSK",
        {
            "lrsid_null": lrsid.isNull(),
            "lrsid_width": lrsid.isNotNull() & (F.char_length(lrsid) != 18),
            "milepost_null": F.col("BeginLogMile").isNull() | F.col("EndLogMile").isNull(),
            "milepost_order": F.col("EndLogMile") < F.col("BeginLogMile"),
        },
        "key_repeat",
    )
    crash = _per_key_checks(crashes, "StateCaseNumber", {"logmile_null": F.col("LogMile").isNull()}, "case_repeat")
    # Reports per section key first (combined map-side), so the lookup of
    # keys in the inventory sees one row per key however busy a section is.
    per_section = crashes.groupBy("HWYSectionsAK").agg(F.count(F.lit(1)).alias("_reports"))
    known = (
        roadway.select(F.col("HWYSectionsSK").alias("HWYSectionsAK"))
        .filter(F.col("HWYSectionsAK").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    located = per_section.join(known, "HWYSectionsAK", "left")
    missing = located.agg(
        F.sum("_reports").alias("_rows"),
        F.sum(F.when(F.col("_known").isNull(), F.col("_reports")).otherwise(0)).alias("section_missing"),
    )
    return (
        _check_rows("road_sections", road, ["lrsid_null", "lrsid_width", "milepost_null", "milepost_order", "key_repeat"])
        .unionByName(_check_rows("crash_reports", crash, ["case_repeat", "logmile_null"]))
        .unionByName(_check_rows("crash_reports", missing, ["section_missing"]))
    )


def crash_report_duplicates(crashes: DataFrame) -> DataFrame:
    """Case numbers on more than one row: rows, distinct rows, and whether they conflict.

    Identical rows are folded first (a group by every column, combined
    map-side), so a case number repeated many times never gathers its rows.
    """
    cols = crashes.columns
    distinct_rows = crashes.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_case = distinct_rows.groupBy("StateCaseNumber").agg(
        F.sum("_copies").cast("bigint").alias("Rows"), F.count(F.lit(1)).cast("bigint").alias("Distinct")
    )
    return per_case.filter(F.col("Rows") > 1).withColumn("Conflict", F.col("Distinct") > 1)
