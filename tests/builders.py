"""Small input tables built inside tests.

Every road, route ID, case number and count here is made up for the test.
"""

from __future__ import annotations

import datetime

from roadrisk.schemas import CRASH_REPORTS, PARISH_REF, ROAD_SECTIONS

MAIN = "001000001A000110"  # 16 characters; + feature type + sequence tail below


def route(n: int = 1, feature: str = "1", parish: str = "001") -> str:
    """An 18-character route ID with the given parish prefix and feature type."""
    return f"{parish}A{n:06d}AVE{'N'}{feature}010"


def section(sk, begin, end, aadt, *, lrsid=None, hwy_class="19", length=None, year=2022, parish="1",
            district="2", name="OAK ST", control=None, classification="103", location=None):
    return (
        sk, lrsid or route(), hwy_class, begin, end,
        round(end - begin, 3) if length is None and begin is not None and end is not None else length,
        aadt, name, district, parish, location, year, control, classification,
    )


def sections_df(spark, rows):
    return spark.createDataFrame(rows, ROAD_SECTIONS)


def crash(case, section_key, mile, *, severity="104", date=20200615, year=None, intersection="NO",
          loaded=datetime.datetime(2021, 1, 1)):
    return (case, severity, section_key, mile, date, year or (date // 10000 if date else None), intersection, loaded)


def crashes_df(spark, rows):
    return spark.createDataFrame(rows, CRASH_REPORTS)


def parishes_df(spark):
    rows = [("1", "Alpha", "001", "2"), ("2", "Beta", "003", "2"), ("3", "Gamma", "005", "4")]
    return spark.createDataFrame(rows, PARISH_REF)
