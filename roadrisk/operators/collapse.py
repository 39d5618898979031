"""Segment merge: fill traffic gaps and merge touching, similar sections.

Every step is a window or aggregate keyed by route (``LRSID``).  The
sections are hash-partitioned by route once (``by_route``); the imputation
window (route, class), the neighbour window (route), the run numbering and
the final ``groupBy(route, class, run)`` all reuse that partitioning, so the
whole merge costs a single shuffle.  A route is a physical road, so its
sections are bounded in number however large the inventory grows; the
inventory grows in routes, which spread over partitions.

The run rule (gaps and islands over mileposts):

    a       = AADT, else the touching previous section's AADT, else the
              touching next one's (same route and class, one hop, original values)
    diff(n) = 0 if a is NULL or 0, else |n.a - a| / a
    behind  = previous touches, has the same class and diff(previous) < tolerance
    forward = next touches, has the same class and diff(next) < tolerance
    run     = running count of rows with behind false, per route

Rows with equal begin and end are peers of the running count and share a
run; for ``lag`` and ``lead`` the section key breaks ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.config import CURRENT, ScreeningConfig
from roadrisk.functions.lists import sorted_distinct
from roadrisk.functions.routes import parish_prefix

SEGMENT_COLUMNS = [
    "LRSID",
    "LRSIDParishCode",
    "HighwayClassCode",
    "AADT",
    "BeginLogMile",
    "EndLogMile",
    "SegmentLength",
    "SubsectionCount",
    "RouteNames",
    "ParishCodes",
    "Parishes",
    "DOTDDistricts",
]


def by_route(sections: DataFrame) -> DataFrame:
    """Hash-partition sections by route so every later route window shares it."""
    return sections.repartition("LRSID")


def _order(cfg: ScreeningConfig, tie_break: bool = True) -> list[Column]:
    """Milepost order along a route; an unknown milepost sorts first, as in SQL
    Server, where the method was first written."""
    cols = ["BeginLogMile", "EndLogMile"] if cfg.order_by_end else ["BeginLogMile"]
    keys = [F.col(c).asc_nulls_first() for c in cols]
    return keys + ([F.col("HWYSectionsSK").asc()] if tie_break else [])


def exact_sum(c: str) -> Column:
    """Order-independent sum of a double column (exact in decimal, then back to double)."""
    return F.sum(F.col(c).cast("decimal(28,12)")).cast("double")


def _imputed(cfg: ScreeningConfig, prev_end: Column, prev_aadt: Column, next_begin: Column, next_aadt: Column) -> Column:
    """Own AADT, else the touching previous section's, else (with both sides)
    the touching next one's."""
    candidates = [F.col("AADT"), F.when(prev_end == F.col("BeginLogMile"), prev_aadt)]
    if cfg.impute_sides == "both":
        candidates.append(F.when(next_begin == F.col("EndLogMile"), next_aadt))
    elif cfg.impute_sides != "previous":
        raise ValueError(f"impute_sides must be 'both' or 'previous', not {cfg.impute_sides!r}")
    return F.coalesce(*candidates)


def impute_aadt(sections: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """Add ``ImputedAADT``: own AADT, else a touching neighbour's original AADT.

    Neighbours are adjacent rows within (route, class).  ``cfg.impute_sides``
    is "both" (previous first, then next) or "previous".  One hop only, and
    zero is a value, so it is never replaced.
    """
    w = Window.partitionBy("LRSID", "HighwayClassCode").orderBy(*_order(cfg))
    value = _imputed(
        cfg,
        F.lag("EndLogMile").over(w),
        F.lag("AADT").over(w),
        F.lead("BeginLogMile").over(w),
        F.lead("AADT").over(w),
    )
    return sections.withColumn("ImputedAADT", value)


def _relative_diff(other: Column, own: Column, null_matches: bool) -> Column:
    ratio = F.abs(F.try_divide(other - own, own))
    if null_matches:
        return F.when(own.isNull() | (own == 0), F.lit(0.0)).otherwise(ratio)
    return F.when(own == 0, F.lit(0.0)).otherwise(ratio)


def _flag(cfg: ScreeningConfig, other_aadt: Column, other_mile: Column, mile_here: str, other_class: Column) -> Column:
    """The neighbour touches, has the same class and traffic within tolerance (strict)."""
    test = (
        (_relative_diff(other_aadt, F.col("ImputedAADT"), cfg.null_matches) < F.lit(cfg.tolerance))
        & (other_mile == F.col(mile_here))
        & (other_class == F.col("HighwayClassCode"))
    )
    return F.coalesce(test, F.lit(False))


def neighbour_flags(imputed: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """Add ``Behind`` and ``Forward`` (never NULL) from neighbours along the route.

    Neighbours are adjacent rows of the route in milepost order, whatever
    their class; a flag needs the neighbour to touch exactly, share the
    class and have traffic within ``cfg.tolerance`` (strict) of this row's.
    """
    w = Window.partitionBy("LRSID").orderBy(*_order(cfg))
    return imputed.withColumns(
        {
            "Behind": _flag(
                cfg, F.lag("ImputedAADT").over(w), F.lag("EndLogMile").over(w), "BeginLogMile",
                F.lag("HighwayClassCode").over(w),
            ),
            "Forward": _flag(
                cfg, F.lead("ImputedAADT").over(w), F.lead("BeginLogMile").over(w), "EndLogMile",
                F.lead("HighwayClassCode").over(w),
            ),
        }
    )


def run_position(flagged: DataFrame) -> DataFrame:
    """``SegPos``: 'start' (forward only), 'end' (behind only), else ''."""
    b, f = F.col("Behind"), F.col("Forward")
    return flagged.withColumn(
        "SegPos", F.when(~b & f, F.lit("start")).when(b & ~f, F.lit("end")).otherwise(F.lit(""))
    )


def _run_starts() -> Column:
    return F.when(~F.col("Behind"), 1).otherwise(0)


def run_ids(flagged: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """``RunId``: running count of run starts (rows not behind) along the route.

    The window keeps the default RANGE frame over the mileposts, so sections
    with equal begin and end are peers and share a run.
    """
    w = Window.partitionBy("LRSID").orderBy(*_order(cfg, tie_break=False))
    return flagged.withColumn("RunId", F.sum(_run_starts()).over(w).cast("bigint"))


def runs(sections: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """Sections with ImputedAADT, Behind, Forward and RunId.

    A route is one physical road with a few hundred sections at most, so each
    is processed with windows in one task after a single shuffle.
    """
    return (
        sections.transform(by_route)
        .transform(impute_aadt, cfg)
        .transform(neighbour_flags, cfg)
        .transform(run_ids, cfg)
    )


def merge_runs(numbered: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """One row per (route, class, run): the merged segment.

    Mileposts are the outer ends, length is the exact sum of section lengths,
    AADT the unweighted mean of non-null imputed traffic, and the names,
    parish codes, parish names and districts are sorted distinct lists.
    With ``cfg.split_by_name`` the route name is part of the key, as in the
    earlier rule, and stays as ``RouteNameFull``.
    """
    name = ["RouteNameFull"] if cfg.split_by_name else []
    keys = ["LRSID", "HighwayClassCode", "RunId", *name]
    aadt = F.avg("ImputedAADT")
    if cfg.truncate_aadt:
        aadt = aadt.cast("bigint").cast("double")
    parishes = (
        sorted_distinct("ParishDescription") if "ParishDescription" in numbered.columns else F.array().cast("array<string>")
    )
    merged = numbered.groupBy(*keys).agg(
        aadt.alias("AADT"),
        F.min("BeginLogMile").alias("BeginLogMile"),
        F.max("EndLogMile").alias("EndLogMile"),
        exact_sum("SegmentLength").alias("SegmentLength"),
        F.count(F.lit(1)).alias("SubsectionCount"),
        sorted_distinct("RouteNameFull", strip_quotes=True).alias("RouteNames"),
        sorted_distinct("ParishCode").alias("ParishCodes"),
        parishes.alias("Parishes"),
        sorted_distinct("DOTDDistrict").alias("DOTDDistricts"),
    )
    return merged.withColumn("LRSIDParishCode", parish_prefix("LRSID")).select(*SEGMENT_COLUMNS, *name)


def collapse(sections: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """Sections (already selected and joined to parishes) to merged segments."""
    return runs(sections, cfg).transform(merge_runs, cfg)


def _tolerant_order() -> list[Column]:
    return [F.col("BeginLogMile").asc_nulls_last(), F.col("EndLogMile").asc_nulls_last(), F.col("HWYSectionsSK").asc()]


def _tolerant_start(prev_aadt: Column, prev_end: Column, tolerance: float) -> Column:
    """1 where a row starts a group: it does not touch the previous row, or the
    traffic differs by more than ``tolerance`` of the earlier value."""
    here = F.col("AADT")
    similar = (
        here.isNull()
        | prev_aadt.isNull()
        | ((prev_aadt == 0) & (here == 0))
        | ((prev_aadt > 0) & (F.abs(F.try_divide(here - prev_aadt, prev_aadt)) <= F.lit(tolerance)))
    )
    continues = F.coalesce((prev_end == F.col("BeginLogMile")) & similar, F.lit(False))
    return F.when(continues, 0).otherwise(1)


def null_tolerant_runs(segments: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Add ``GroupId``: runs of touching rows whose traffic is within ``tolerance``
    (inclusive) of the earlier row's, or where either value is unknown.

    Two zeros match; an earlier zero matches nothing else.  A gap or a new
    route always starts a group, and every row belongs to exactly one group.
    A row with an unknown milepost sorts last and so stands in a group of
    its own.
    """
    w = Window.partitionBy("LRSID").orderBy(*_tolerant_order())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = _tolerant_start(F.lag("AADT").over(w), F.lag("EndLogMile").over(w), tolerance)
    flagged = segments.transform(by_route).withColumn("_starts", starts)
    return flagged.withColumn("GroupId", F.sum("_starts").over(running).cast("bigint")).drop("_starts")


def recollapse(segments: DataFrame, hwy_class: str = "19", tolerance: float = 0.05) -> DataFrame:
    """Merge the segments of one class again under the null-tolerant rule."""
    one_class = segments.filter(F.col("HighwayClassCode") == F.lit(hwy_class)).filter(F.col("LRSID").isNotNull())
    grouped = one_class.transform(null_tolerant_runs, tolerance)
    return grouped.groupBy("LRSID", "HighwayClassCode", "GroupId").agg(
        F.min("BeginLogMile").alias("BeginLogMile"),
        F.max("EndLogMile").alias("EndLogMile"),
        exact_sum("SegmentLength").alias("TotalSegmentLength"),
        F.avg("AADT").alias("AvgAADT"),
    ).drop("GroupId")
