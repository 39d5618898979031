"""Inventory selection: local road sections, route lists, route lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.config import CURRENT, ScreeningConfig
from roadrisk.functions.routes import is_route_id, parish_prefix, route_fields, route_key


def feature_type_filter(df: DataFrame, types: tuple[str, ...], column: str = "LRSID") -> DataFrame:
    """Keep 18-character route IDs whose 15th character is in ``types``."""
    return df.filter(is_route_id(column, types))


def local_roads(roadway: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """Sections of the inventory year on local roads with a main-line route ID.

    Local means no control section and an ownership class in
    ``cfg.classifications``.  The year, control-section and class tests are
    plain column predicates, so they reach the Parquet scan.
    """
    return roadway.filter(
        (F.col("YEAR") == cfg.year)
        & F.col("LRSID").isNotNull()
        & F.col("ControlSection").isNull()
        & F.col("RoadClassificationCode").isin(list(cfg.classifications))
    ).transform(feature_type_filter, cfg.section_feature_types)


def main_line_sections(roadway: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """Sections of the inventory year with a main-line route ID (any ownership)."""
    return roadway.filter(F.col("YEAR") == cfg.year).transform(feature_type_filter, cfg.section_feature_types)


def attach_parish(sections: DataFrame, parishes: DataFrame) -> DataFrame:
    """Inner join to the parish table on ``ParishCode``; unknown parishes drop."""
    p = parishes.select("ParishCode", "ParishDescription").dropDuplicates(["ParishCode"])
    return sections.join(p, "ParishCode", "inner")


def restrict_routes(df: DataFrame, routes: DataFrame, column: str = "LRSID") -> DataFrame:
    """Semi join to a route list: repeats in the list never multiply rows."""
    listed = routes.select(F.col("LRSID").alias(column)).filter(F.col(column).isNotNull())
    return df.join(listed, column, "left_semi")


def lookup_segments(df: DataFrame, hwy_class: str | None = None, route: str | None = None) -> DataFrame:
    """Select one highway class and/or one route by equality (pushed to the scan)."""
    if hwy_class is not None:
        df = df.filter(F.col("HighwayClassCode") == F.lit(str(hwy_class)))
    if route is not None:
        df = df.filter(F.col("LRSID") == F.lit(str(route)))
    return df


def busiest_route(sections: DataFrame) -> str | None:
    """The route that carries most traffic: vehicles a day times thousandths of a mile.

    Both are whole numbers, so the sum doesn't depend on its order.  Routes with
    equal traffic go by their ID; without known traffic there is none.
    """
    carried = F.col("AADT").cast("bigint") * F.round(F.col("SegmentLength") * 1000).cast("bigint")
    routes = sections.groupBy("LRSID").agg(F.sum(carried).alias("carried")).filter("carried IS NOT NULL")
    top = routes.agg(F.min_by("LRSID", F.struct(-F.col("carried"), "LRSID"))).first()
    return top[0]


def parse_route_id(df: DataFrame, column: str = "LRSID") -> DataFrame:
    """One row per distinct 18-character route ID, split into its seven fields."""
    ids = df.select(column).filter(is_route_id(column)).distinct()
    return ids.select(F.col(column).alias("LRSID"), *route_fields(column), route_key(column).alias("RouteKey"))


def with_parish_prefix(df: DataFrame) -> DataFrame:
    return df.withColumn("LRSIDParishCode", parish_prefix("LRSID"))


def order_by_location(df: DataFrame, with_class: bool = False) -> DataFrame:
    """Sort by route, optionally class, then mileposts."""
    keys = ["LRSID"] + (["HighwayClassCode"] if with_class else []) + ["BeginLogMile", "EndLogMile"]
    return df.orderBy(*keys)
