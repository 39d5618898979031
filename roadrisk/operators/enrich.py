"""Dimension lookups: class description, direction, owning parish, name lists.

All lookups are against small lookup tables (parishes, highway
classes), broadcast behind a row-count guard.  The owning parish comes
from the route ID's first three characters, which are a FIPS code, not the
section's ``ParishCode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.lists import encode_list, sorted_distinct
from roadrisk.functions.routes import parish_prefix


def direction_of(description: str | Column, patterns: tuple[str, ...] = ("%DIVIDED%",)) -> Column:
    """[1, 2] when the class description matches a pattern (any letter case), else [1].

    '%DIVIDED%' also matches 'UNDIVIDED'; pass a whole-word pattern such as
    '% DIVIDED%' to exclude it.  A NULL description gives [1].
    """
    d = F.col(description) if isinstance(description, str) else description
    hit = F.lit(False)
    for pattern in patterns:
        hit = hit | F.coalesce(d.ilike(pattern), F.lit(False))
    return F.when(hit, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))


def class_direction(classes: DataFrame, patterns: tuple[str, ...] = ("%DIVIDED%",)) -> DataFrame:
    return classes.select("HighwayClassCode", "HighwayClass", direction_of("HighwayClass", patterns).alias("Direction"))


def attach_class(segments: DataFrame, classes: DataFrame) -> DataFrame:
    """Left join adding ``HighwayClassDescription``; unknown classes keep a NULL."""
    c = classes.select("HighwayClassCode", F.col("HighwayClass").alias("HighwayClassDescription")).dropDuplicates(
        ["HighwayClassCode"]
    )
    return segments.join(c, "HighwayClassCode", "left")


def _owners(parishes: DataFrame, **names: str) -> DataFrame:
    cols = [F.col("FIPS_Code").alias("_fips")] + [F.col(src).alias(dst) for dst, src in names.items()]
    return parishes.select(*cols).dropDuplicates(["_fips"])


def attach_ownership(segments: DataFrame, parishes: DataFrame) -> DataFrame:
    """Inner join of the route prefix to ``FIPS_Code`` (exact text), adding
    ``ParishOwnership`` and ``DOTDDistrictOwnership``; unknown prefixes drop."""
    owners = _owners(parishes, ParishOwnership="ParishDescription", DOTDDistrictOwnership="District_DOTD")
    joined = segments.join(owners, parish_prefix("LRSID") == F.col("_fips"), "inner")
    return joined.drop("_fips")


def attach_direction(segments: DataFrame, classes: DataFrame) -> DataFrame:
    """Inner join adding ``Direction``; segments of an unknown class drop."""
    d = class_direction(classes).select("HighwayClassCode", "Direction").dropDuplicates(["HighwayClassCode"])
    return segments.join(d, "HighwayClassCode", "inner")


def attach_direction_owner(segments: DataFrame, classes: DataFrame, parishes: DataFrame) -> DataFrame:
    """``attach_direction``, then a left join adding ``OwnershipParish`` by route prefix."""
    owners = _owners(parishes, OwnershipParish="ParishDescription")
    with_dir = attach_direction(segments, classes)
    return with_dir.join(owners, parish_prefix("LRSID") == F.col("_fips"), "left").drop("_fips")


def route_lists(sections: DataFrame) -> DataFrame:
    """Distinct names, parish codes and districts per route, as sorted arrays,
    plus the names as JSON text for export."""
    lists = sections.groupBy("LRSID").agg(
        sorted_distinct("RouteNameFull", strip_quotes=True).alias("RouteNames"),
        sorted_distinct("ParishCode").alias("ParishCodes"),
        sorted_distinct("DOTDDistrict").alias("DOTDDistricts"),
    )
    return lists.withColumn("RouteNamesJson", encode_list("RouteNames"))


def resolve_parish_lists(sections: DataFrame, parishes: DataFrame) -> DataFrame:
    """Earlier rule: per route, look up names of its parish codes after grouping.

    Unknown codes drop, and so does a route with no known code.
    """
    codes = sections.select("LRSID", "ParishCode").filter(F.col("ParishCode").isNotNull()).dropDuplicates()
    names = parishes.select("ParishCode", "ParishDescription").dropDuplicates(["ParishCode"])
    known = codes.join(names, "ParishCode", "inner")
    return known.groupBy("LRSID").agg(
        F.array_sort(F.collect_set("ParishCode")).alias("ParishCodes"),
        F.array_sort(F.collect_set("ParishDescription")).alias("Parishes"),
    )
