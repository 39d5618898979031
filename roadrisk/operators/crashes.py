"""Crash selection, location and counting.

The crash table is the largest input and one busy section may carry a
large share of all reports.  Counting therefore aggregates crashes to one
row per (section, milepost) *before* any join: the aggregation combines
map-side, so a hot section shrinks to at most one row per distinct
milepost on it, and every later join and shuffle sees bounded keys.
Row-level outputs (``assign_crashes``, ``study_crashes``, ``locate_crashes``)
keep every crash row.  They find its section in a hash table, so the crashes of
a hot section are never held together; AQE's skew-join splitting shares out the work.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.config import CURRENT, ScreeningConfig
from roadrisk.functions.routes import feature_type, is_route_id, route_key
from roadrisk.functions.severity import (
    COUNT_COLUMNS,
    SEVERITY_COLUMNS,
    severity_flags,
    severity_sums,
    total_crashes,
)
from roadrisk.operators.intervals import interval_join
from roadrisk.sources.sinks import cut_lineage

CRASH_COLUMNS = [
    "StateCaseNumber",
    "CrashSeverityCode",
    "HWYSectionsAK",
    "LogMile",
    "DateSK",
    "CrashYear",
    "IsIntersection",
    "ReportLoadedAt",
]


def non_intersection(crashes: DataFrame) -> DataFrame:
    return crashes.filter(F.upper(F.trim(F.col("IsIntersection"))) == F.lit("NO"))


def period_crashes(crashes: DataFrame, cfg: ScreeningConfig = CURRENT, by: str = "DateSK") -> DataFrame:
    """Non-intersection crashes with a milepost, inside the inclusive study period.

    ``by="DateSK"`` compares the yyyymmdd date, ``by="CrashYear"`` the year.
    """
    if by == "DateSK":
        in_period = F.col("DateSK").between(cfg.first_date, cfg.last_date)
    elif by == "CrashYear":
        in_period = F.col("CrashYear").between(cfg.first_year, cfg.last_year)
    else:
        raise ValueError(f"by must be 'DateSK' or 'CrashYear', not {by!r}")
    return crashes.filter(F.col("LogMile").isNotNull() & in_period).transform(non_intersection)


def section_routes(roadway: DataFrame, types: tuple[str, ...] | None = None, local_only: bool = False) -> DataFrame:
    """(HWYSectionsSK, LRSID) of sections of every year, optionally by feature type."""
    s = roadway
    if local_only:
        s = s.filter(F.col("ControlSection").isNull())
    s = s.select("HWYSectionsSK", "LRSID")
    if types is not None:
        s = s.filter(is_route_id("LRSID", types))
    return s


def with_section_route(crashes: DataFrame, sections: DataFrame) -> DataFrame:
    """Every crash row joined to the section it points at (inner join).

    A task holds its share of the sections and streams the crashes past them.
    Sorting both sides instead would hold all crashes of a busy section in one task.
    """
    held = sections.hint("shuffle_hash")
    return crashes.join(held, crashes["HWYSectionsAK"] == held["HWYSectionsSK"], "inner")


def locate_crashes(crashes: DataFrame, roadway: DataFrame) -> DataFrame:
    """Give each crash its route through the section it points at (inner join).

    Adds ``LRSID``, its direction-neutral ``RouteKey`` and ``FeatureType``.
    """
    return with_section_route(crashes, section_routes(roadway)).select(
        *CRASH_COLUMNS,
        "LRSID",
        route_key("LRSID").alias("RouteKey"),
        feature_type("LRSID").alias("FeatureType"),
    )


def study_crashes(crashes: DataFrame, roadway: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """Crashes of the study: in period, non-intersection, located, on a main or
    opposite carriageway.  Adds the crash's route ``LRSID``; repeats stay."""
    sections = section_routes(roadway, cfg.crash_feature_types)
    return with_section_route(period_crashes(crashes, cfg), sections).select(*CRASH_COLUMNS, "LRSID")


def crash_severity_flags(crashes: DataFrame) -> DataFrame:
    """Five 0/1 severity columns per crash row."""
    return crashes.select("StateCaseNumber", "HWYSectionsAK", "CrashSeverityCode", *severity_flags())


def crash_points(crashes: DataFrame) -> DataFrame:
    """Pre-aggregate crashes to one row per (section, milepost) with severity sums
    and the number of crash rows (``Crashes``).  Combines map-side."""
    return (
        crashes.select("HWYSectionsAK", "LogMile", *severity_flags())
        .groupBy("HWYSectionsAK", "LogMile")
        .agg(*severity_sums(), F.count(F.lit(1)).alias("Crashes"))
    )


def counts_by_section(crashes: DataFrame) -> DataFrame:
    """Severity counts per section key (every crash row, no filter)."""
    return (
        crashes.select("HWYSectionsAK", *severity_flags())
        .groupBy("HWYSectionsAK")
        .agg(*severity_sums())
        .withColumn("TotalCrashes", total_crashes())
    )


def attach_section_counts(segments: DataFrame, counts: DataFrame, key: str = "HWYSectionsSK") -> DataFrame:
    """Left join of per-section counts; a section without crashes gets zeros."""
    joined = segments.join(counts.withColumnRenamed("HWYSectionsAK", key), key, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in COUNT_COLUMNS})


def _match_key(cfg: ScreeningConfig, lrsid: str):
    if cfg.crash_match == "both_directions":
        return route_key(lrsid)
    if cfg.crash_match == "exact":
        return F.col(lrsid)
    raise ValueError(f"crash_match must be 'both_directions' or 'exact', not {cfg.crash_match!r}")


def study_points(crashes: DataFrame, roadway: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """Study crashes pre-aggregated per (section, milepost), with the crash route's match key."""
    types = cfg.crash_feature_types if cfg.crash_match == "both_directions" else None
    points = crash_points(period_crashes(crashes, cfg))
    sections = section_routes(roadway, types)
    located = points.join(sections, points["HWYSectionsAK"] == sections["HWYSectionsSK"], "inner")
    return located.select(
        _match_key(cfg, "LRSID").alias("_crash_key"), F.col("LogMile").alias("_mile"), *SEVERITY_COLUMNS, "Crashes"
    )


def continued_ends(segments: DataFrame, key_col: str) -> DataFrame:
    """Add ``_continued``: a later segment of the same route starts where this one ends.

    A segment without length starts where it ends itself; only one with
    length comes after it.
    """
    has_length = F.col("EndLogMile") > F.col("BeginLogMile")
    starts = segments.groupBy(F.col(key_col).alias("_ck"), F.col("BeginLogMile").alias("_cb")).agg(F.max(has_length).alias("_cl"))
    cond = (F.col(key_col) == F.col("_ck")) & (F.col("EndLogMile") == F.col("_cb")) & (has_length | F.col("_cl"))
    flagged = segments.join(starts, cond, "left").withColumn("_continued", F.col("_ck").isNotNull())
    return flagged.drop("_ck", "_cb", "_cl")


def count_crashes(
    segments: DataFrame,
    crashes: DataFrame,
    roadway: DataFrame,
    cfg: ScreeningConfig = CURRENT,
    key: str = "HWYSectionsSK",
) -> DataFrame:
    """Severity counts of study crashes per segment, placed by route and milepost.

    ``segments`` needs ``key``, ``LRSID``, ``BeginLogMile`` and ``EndLogMile``.
    Returns ``key`` and the six count columns for every segment, zero where
    no crash matched.  ``cfg.crash_match`` chooses direction-neutral or exact
    route matching, ``cfg.bounds`` closed or half-open mileposts.
    """
    seg = segments.select(
        F.col(key).alias("_seg"),
        _match_key(cfg, "LRSID").alias("_seg_key"),
        F.col("BeginLogMile").alias("_begin"),
        F.col("EndLogMile").alias("_end"),
    )
    continued = None
    if cfg.bounds == "half_open":
        seg = continued_ends(
            seg.withColumnsRenamed({"_begin": "BeginLogMile", "_end": "EndLogMile"}), "_seg_key"
        ).withColumnsRenamed({"BeginLogMile": "_begin", "EndLogMile": "_end"})
        continued = "_continued"
    matched = interval_join(
        study_points(crashes, roadway, cfg),
        seg,
        point_key="_crash_key",
        interval_key="_seg_key",
        position="_mile",
        begin="_begin",
        end="_end",
        bounds=cfg.bounds,
        continued=continued,
    )
    counts = matched.groupBy("_seg").agg(*severity_sums())
    filled = segments.select(F.col(key).alias("_seg")).join(counts, "_seg", "left")
    filled = filled.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in SEVERITY_COLUMNS})
    return filled.select(F.col("_seg").alias(key), *SEVERITY_COLUMNS, total_crashes())


def count_periods(
    segments: DataFrame, crashes: DataFrame, roadway: DataFrame, periods: dict[str, tuple[int, int]],
    cfg: ScreeningConfig = CURRENT, key: str = "HWYSectionsSK",
) -> DataFrame:
    """``count_crashes`` for several, possibly overlapping, study periods in one pass.

    ``periods`` maps a name to its first and last day (yyyymmdd).  Returns
    ``key``, ``Period`` and the count columns for every segment and period.
    """
    days = F.col("DateSK")
    widest = replace(cfg, first_date=min(a for a, _ in periods.values()), last_date=max(b for _, b in periods.values()))
    within = F.array_compact(F.array(*[F.when(days.between(a, b), F.lit(name)) for name, (a, b) in periods.items()]))
    dated = period_crashes(crashes, widest).select("HWYSectionsAK", "LogMile", F.explode(within).alias("Period"), *severity_flags())
    points = dated.groupBy("HWYSectionsAK", "LogMile", "Period").agg(*severity_sums())
    sections = section_routes(roadway, cfg.crash_feature_types if cfg.crash_match == "both_directions" else None)
    located = points.join(sections, points["HWYSectionsAK"] == sections["HWYSectionsSK"]).select(
        _match_key(cfg, "LRSID").alias("_crash_key"), F.col("LogMile").alias("_mile"), "Period", *SEVERITY_COLUMNS
    )
    own = segments.select(
        F.col(key).alias("_seg"), _match_key(cfg, "LRSID").alias("_seg_key"), F.col("BeginLogMile").alias("_begin"), F.col("EndLogMile").alias("_end")
    )
    matched = interval_join(located, own, point_key="_crash_key", interval_key="_seg_key", position="_mile", begin="_begin", end="_end")
    counts = matched.groupBy(F.col("_seg").alias(key), "Period").agg(*severity_sums())
    every = segments.select(key, F.explode(F.array(*map(F.lit, periods))).alias("Period"))
    filled = every.join(counts, [key, "Period"], "left").withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in SEVERITY_COLUMNS})
    return filled.select(key, "Period", *SEVERITY_COLUMNS, total_crashes())


def assign_crashes(
    segments: DataFrame, crashes: DataFrame, roadway: DataFrame, cfg: ScreeningConfig = CURRENT
) -> DataFrame:
    """One row per (segment, study crash row) match; boundaries inclusive.

    A crash on a shared end matches both segments; segments without a match
    do not appear.  Class is not compared.
    """
    study = study_crashes(crashes, roadway, cfg).select(
        _match_key(cfg, "LRSID").alias("_crash_key"),
        "StateCaseNumber",
        "CrashSeverityCode",
        F.col("LRSID").alias("CrashLRSID"),
        "LogMile",
        "DateSK",
    )
    seg = segments.select(
        "HWYSectionsSK",
        F.col("LRSID").alias("SegmentLRSID"),
        _match_key(cfg, "LRSID").alias("_seg_key"),
        F.col("BeginLogMile").alias("_begin"),
        F.col("EndLogMile").alias("_end"),
    )
    matched = interval_join(
        study,
        seg,
        point_key="_crash_key",
        interval_key="_seg_key",
        position="LogMile",
        begin="_begin",
        end="_end",
        bounds=cfg.bounds,
    )
    return matched.select(
        "HWYSectionsSK", "SegmentLRSID", "StateCaseNumber", "CrashSeverityCode", "CrashLRSID", "LogMile", "DateSK"
    )


def recount_intervals(
    requests: DataFrame, crashes: DataFrame, roadway: DataFrame, cfg: ScreeningConfig = CURRENT
) -> DataFrame:
    """Severity counts straight from the sources for requested exact routes and
    closed milepost ranges.

    Counts crashes of the study years (``CrashYear``) on sections with no
    control section, whatever their year.  Duplicate requests collapse to
    one; a request that no crash row matches gives no row.
    """
    wanted = requests.select("LRSID", "BeginLogMile", "EndLogMile").dropDuplicates()
    points = crash_points(period_crashes(crashes, cfg, by="CrashYear"))
    sections = section_routes(roadway, local_only=True)
    located = points.join(sections, points["HWYSectionsAK"] == sections["HWYSectionsSK"], "inner").select(
        F.col("LRSID").alias("_crash_key"), F.col("LogMile").alias("_mile"), *SEVERITY_COLUMNS
    )
    matched = interval_join(
        located,
        wanted,
        point_key="_crash_key",
        interval_key="LRSID",
        position="_mile",
        begin="BeginLogMile",
        end="EndLogMile",
    )
    return (
        matched.groupBy("LRSID", "BeginLogMile", "EndLogMile")
        .agg(*severity_sums())
        .withColumn("TotalCrashes", total_crashes())
    )


def apply_corrections(segments: DataFrame, recounts: DataFrame) -> DataFrame:
    """Overwrite the six counts where route and both mileposts equal a recount's.

    Adds ``Corrected``.  Recount keys must be unique; a duplicate would
    duplicate segments, so it is rejected.  The recounts are computed once.
    """
    keys = ["LRSID", "BeginLogMile", "EndLogMile"]
    fix = recounts.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in COUNT_COLUMNS])
    fix = cut_lineage(fix.withColumn("_fix", F.lit(True)), "recounts")
    dupes = fix.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise ValueError(f"duplicate correction key {tuple(dupes[0][:3])}")
    joined = segments.join(fix, keys, "left")
    out = joined.withColumns({c: F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast("bigint") for c in COUNT_COLUMNS})
    out = out.withColumn("Corrected", F.coalesce(F.col("_fix"), F.lit(False)))
    return out.drop("_fix", *[f"_new_{c}" for c in COUNT_COLUMNS])


def correction_report(segments: DataFrame, requests: DataFrame, recounts: DataFrame) -> DataFrame:
    """What became of each distinct recount request.

    ``segments`` have a ``TotalCrashes``.  ``Matching`` counts the segments with
    exactly the requested route and mileposts, ``Overlapping`` those that share
    any part of it.  ``Outcome`` is 'applied', 'no crash' (a segment matches, but
    the recount found none) or 'no segment'.
    """
    keys = ["LRSID", "BeginLogMile", "EndLogMile"]
    wanted = requests.select(*keys).distinct()
    own = segments.select(
        F.col("LRSID").alias("_route"), F.col("BeginLogMile").alias("_begin"), F.col("EndLogMile").alias("_end"), F.col("TotalCrashes").alias("_total")
    )
    exact = (F.col("_begin") == F.col("BeginLogMile")) & (F.col("_end") == F.col("EndLogMile"))
    touching = (F.col("_begin") < F.col("EndLogMile")) & (F.col("_end") > F.col("BeginLogMile"))
    found = (
        wanted.join(own, (F.col("LRSID") == F.col("_route")) & (exact | touching), "left")
        .groupBy(*keys)
        .agg(
            F.count_if(exact).alias("Matching"),
            F.count_if(exact | touching).alias("Overlapping"),
            F.sum(F.when(exact, F.col("_total"))).alias("CountedTotal"),
        )
    )
    outcome = F.when(F.col("Matching") == 0, "no segment").when(F.col("RecountedTotal").isNull(), "no crash").otherwise("applied")
    again = recounts.select(*keys, F.col("TotalCrashes").alias("RecountedTotal"))
    return found.join(again, keys, "left").select(
        *keys, outcome.alias("Outcome"), "Matching", "Overlapping", "CountedTotal", "RecountedTotal"
    )
