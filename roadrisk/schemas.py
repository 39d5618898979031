"""Declared schemas of the screening inputs.

Every input is read with an explicit schema so that a file with a drifted
type fails loudly instead of silently changing query semantics.  Column
names follow the agency's inventory and crash databases.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ROAD_SECTIONS = _struct(
    ("HWYSectionsSK", LongType()),
    ("LRSID", StringType()),
    ("HighwayClassCode", StringType()),
    ("BeginLogMile", DoubleType()),
    ("EndLogMile", DoubleType()),
    ("SegmentLength", DoubleType()),
    ("AADT", DoubleType()),
    ("RouteNameFull", StringType()),
    ("DOTDDistrict", StringType()),
    ("ParishCode", StringType()),
    ("LocationID", StringType()),
    ("YEAR", IntegerType()),
    ("ControlSection", StringType()),
    ("RoadClassificationCode", StringType()),
)

CRASH_REPORTS = _struct(
    ("StateCaseNumber", StringType()),
    ("CrashSeverityCode", StringType()),
    ("HWYSectionsAK", LongType()),
    ("LogMile", DoubleType()),
    ("DateSK", IntegerType()),
    ("CrashYear", IntegerType()),
    ("IsIntersection", StringType()),
    ("ReportLoadedAt", TimestampType()),
)

PARISH_REF = _struct(
    ("ParishCode", StringType()),
    ("ParishDescription", StringType()),
    ("FIPS_Code", StringType()),
    ("District_DOTD", StringType()),
)

HIGHWAY_CLASS_REF = _struct(
    ("HighwayClassCode", StringType()),
    ("HighwayClass", StringType()),
)

SPF_COEFFICIENTS = _struct(
    ("HwyClassCode", StringType()),
    ("Y", DoubleType()),
    ("TL_B1", DoubleType()),
    ("TL_B2", DoubleType()),
    ("TL_B3", DoubleType()),
    ("TL_B4", DoubleType()),
    ("TL_OD", DoubleType()),
    ("FI_B1", DoubleType()),
    ("FI_B2", DoubleType()),
    ("FI_B3", DoubleType()),
    ("FI_B4", DoubleType()),
    ("FI_OD", DoubleType()),
)

COUNT_CORRECTIONS = _struct(
    ("LRSID", StringType()),
    ("BeginLogMile", DoubleType()),
    ("EndLogMile", DoubleType()),
)

ROUTE_WATCHLIST = _struct(("LRSID", StringType()))

TABLES: dict[str, StructType] = {
    "road_sections": ROAD_SECTIONS,
    "crash_reports": CRASH_REPORTS,
    "parish_ref": PARISH_REF,
    "highway_class_ref": HIGHWAY_CLASS_REF,
    "spf_coefficients": SPF_COEFFICIENTS,
    "count_corrections": COUNT_CORRECTIONS,
    "route_watchlist": ROUTE_WATCHLIST,
}

# Coefficient columns of one crash model, in workbook order.
SPF_COLUMNS = [f.name for f in SPF_COEFFICIENTS.fields if f.name != "HwyClassCode"]
