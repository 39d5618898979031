"""Runnable jobs: one function per screening query, each taking
``(spark, base)`` where ``base`` is the folder holding the input tables as
``<name>.parquet``.

Where a job needs "segments" but is about a single step, it uses the
inventory rows of the year as stand-in segments (one per section key), so
the step can be checked on its own.  The end-to-end jobs
(``segment_crash_table``, ``psi_list``, ``hpsi_list``, ``screening_run``)
use real merged segments.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from roadrisk.config import CURRENT, LEGACY
from roadrisk.operators import collapse as C
from roadrisk.operators import crashes as K
from roadrisk.operators import enrich as E
from roadrisk.operators import model as M
from roadrisk.operators import quality as Q
from roadrisk.operators import ranking as R
from roadrisk.operators import reports as P
from roadrisk.operators import fitting, roads
from roadrisk.operators import sweeps as W
from roadrisk.plans import screening as S
from roadrisk.sources.sinks import cut_lineage, output_folder, replace_table, write_csv
from roadrisk.sources.workbooks import write_workbooks
from roadrisk.streaming import crash_counts, late_reports
from roadrisk.sources.tables import Inputs

ROAD_COLUMNS = [
    "HWYSectionsSK", "LRSID", "HighwayClassCode", "BeginLogMile", "EndLogMile", "SegmentLength", "AADT",
    "RouteNameFull", "DOTDDistrict", "ParishCode", "LocationID", "YEAR", "ControlSection", "RoadClassificationCode",
]
COUNTS = ["Fatal", "Serious", "Minor", "Possible", "PDO", "TotalCrashes"]
SPF_OUT = ["Y", "TL_B1", "TL_B2", "TL_B3", "TL_B4", "TL_OD", "FI_B1", "FI_B2", "FI_B3", "FI_B4", "FI_OD"]


# ---------------------------------------------------------------- stand-ins

def _year_sections(t: Inputs) -> DataFrame:
    """Inventory rows of the year with a route ID."""
    return t.road_sections.filter((F.col("YEAR") == CURRENT.year) & F.col("LRSID").isNotNull())


def _main_line(t: Inputs) -> DataFrame:
    return roads.main_line_sections(t.road_sections)


def _local(t: Inputs) -> DataFrame:
    return roads.local_roads(t.road_sections)


def _local_with_parish(t: Inputs) -> DataFrame:
    return roads.local_roads(t.road_sections).transform(roads.attach_parish, t.parish_ref)


def _scorable_with_counts(t: Inputs) -> DataFrame:
    scorable, _, _ = M.split_exposure(_local(t))
    return K.attach_section_counts(scorable, K.counts_by_section(t.crash_reports))


def _scored(t: Inputs, cfg=CURRENT) -> DataFrame:
    return M.score(_scorable_with_counts(t), t.spf_coefficients, cfg)


def _scored_once(t: Inputs, cfg=CURRENT) -> DataFrame:
    """Scored stand-ins staged once, for jobs that rank them (several actions)."""
    return cut_lineage(_scored(t, cfg), "scored")


# ---------------------------------------------------------------- selection

def local_roads(spark: SparkSession, base: str) -> DataFrame:
    """Current local road sections that screening works on."""
    return roads.local_roads(Inputs(spark, base).raw("road_sections")).select(*ROAD_COLUMNS)


def restrict_routes(spark: SparkSession, base: str) -> DataFrame:
    """Inventory rows whose route is on the watch list."""
    t = Inputs(spark, base)
    return roads.restrict_routes(t.raw("road_sections"), t.route_watchlist).select(*ROAD_COLUMNS)


def busiest_road(spark: SparkSession, base: str, route: str | None = None) -> DataFrame:
    """One local road in driving order, to look up its sections: ``route``, or the
    road that carries most traffic."""
    local = _local(Inputs(spark, base))
    route = route or roads.busiest_route(local)
    found = roads.lookup_segments(local, route=route) if route else local.limit(0)
    return roads.order_by_location(found.select(*ROAD_COLUMNS))


def parse_route_id(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct 18-character route ID split into its seven fields."""
    return roads.parse_route_id(Inputs(spark, base).road_sections)


# ---------------------------------------------------------------- merge

def impute_aadt(spark: SparkSession, base: str, cfg=CURRENT) -> DataFrame:
    """Missing traffic filled from a touching neighbour of the same route and class."""
    t = Inputs(spark, base)
    imputed = C.runs(_local_with_parish(t), cfg)
    return imputed.select("HWYSectionsSK", "LRSID", "HighwayClassCode", "BeginLogMile", "EndLogMile", "AADT", "ImputedAADT")


def impute_aadt_previous(spark: SparkSession, base: str) -> DataFrame:
    """Earlier imputation: previous touching section only, neighbours by begin milepost."""
    return impute_aadt(spark, base, replace(CURRENT, impute_sides="previous", order_by_end=False))


def _flagged(t: Inputs, cfg=CURRENT) -> DataFrame:
    """Local sections with imputed traffic, merge flags and run numbers."""
    return C.runs(_local_with_parish(t), cfg)


def neighbour_flags(spark: SparkSession, base: str) -> DataFrame:
    """Whether each local section may merge with its previous and next section."""
    return _flagged(Inputs(spark, base)).select("HWYSectionsSK", "LRSID", "ImputedAADT", "Behind", "Forward")


def run_position(spark: SparkSession, base: str) -> DataFrame:
    """Start, end or middle of a mergeable run."""
    return _flagged(Inputs(spark, base)).transform(C.run_position).select("HWYSectionsSK", "Behind", "Forward", "SegPos")


def run_ids(spark: SparkSession, base: str) -> DataFrame:
    """Mergeable runs numbered along each route (gaps and islands)."""
    return _flagged(Inputs(spark, base)).select("HWYSectionsSK", "LRSID", "Behind", "RunId")


def collapse_segments(spark: SparkSession, base: str, tolerance: float = 0.025, table: str = "collapsed_segments") -> DataFrame:
    """Merged segments, written as a table that replaces any earlier one."""
    t = Inputs(spark, base)
    cfg = replace(CURRENT, tolerance=tolerance)
    return replace_table(S.collapse_segments(t.road_sections, t.parish_ref, cfg), table)


def collapse_segments_5pct(spark: SparkSession, base: str) -> DataFrame:
    """The same merge at a 5 percent traffic tolerance."""
    return collapse_segments(spark, base, tolerance=0.05, table="collapsed_segments_5pct")


def legacy_collapse_segments(spark: SparkSession, base: str) -> DataFrame:
    """Merged segments under the earlier rules."""
    t = Inputs(spark, base)
    return S.legacy_collapse_segments(t.road_sections, t.parish_ref)


RECOLLAPSED_SCHEMA = StructType(
    [
        StructField("LRSID", StringType()),
        StructField("HighwayClassCode", StringType()),
        StructField("BeginLogMile", DoubleType()),
        StructField("EndLogMile", DoubleType()),
        StructField("TotalSegmentLength", DoubleType()),
        StructField("AvgAADT", DoubleType()),
    ]
)


def recollapse_segments(spark: SparkSession, base: str, hwy_class: str = "19") -> DataFrame:
    """One class merged again with the null-tolerant 5 percent rule, exported as CSV.

    Returns the CSV read back with its declared schema.
    """
    t = Inputs(spark, base)
    stand_in = t.road_sections.filter(F.col("YEAR") == CURRENT.year)
    merged = C.recollapse(stand_in, hwy_class=hwy_class, tolerance=0.05).select(*RECOLLAPSED_SCHEMA.names)
    path = output_folder(spark, f"recollapsed_class_{hwy_class}_csv-{uuid.uuid4().hex[:12]}")
    write_csv(merged, path)
    return spark.read.schema(RECOLLAPSED_SCHEMA).option("header", True).csv(path)


def segment_ids(spark: SparkSession, base: str) -> DataFrame:
    """Deterministic numbers 1..N in route and milepost order."""
    t = Inputs(spark, base)
    ids = R.segment_ids(_year_sections(t), stage_input=False)
    return ids.select("HWYSectionsSK", "LRSID", "BeginLogMile", "EndLogMile", "ID")


def route_lists(spark: SparkSession, base: str) -> DataFrame:
    """Distinct names, parish codes and districts per route."""
    return E.route_lists(_local(Inputs(spark, base)))


# ---------------------------------------------------------------- crashes

def study_crashes(spark: SparkSession, base: str) -> DataFrame:
    """Crash reports usable for the five-year study, with their route."""
    t = Inputs(spark, base)
    return K.study_crashes(t.crash_reports, t.road_sections)


def locate_crashes(spark: SparkSession, base: str) -> DataFrame:
    """Each crash report with the route of the section it points at."""
    t = Inputs(spark, base)
    return K.locate_crashes(t.crash_reports, t.road_sections)


def crash_severity_flags(spark: SparkSession, base: str) -> DataFrame:
    """Five 0/1 severity indicator columns per crash report."""
    return K.crash_severity_flags(Inputs(spark, base).crash_reports)


def assign_crashes(spark: SparkSession, base: str) -> DataFrame:
    """Study crashes placed on segments by direction-neutral route and milepost."""
    t = Inputs(spark, base)
    return K.assign_crashes(_main_line(t), t.crash_reports, t.road_sections)


def count_crashes(spark: SparkSession, base: str, cfg=CURRENT) -> DataFrame:
    """Study crashes per segment by severity, zero where none."""
    t = Inputs(spark, base)
    return K.count_crashes(_main_line(t), t.crash_reports, t.road_sections, cfg)


def count_crashes_exact(spark: SparkSession, base: str) -> DataFrame:
    """Earlier count rule: crashes matched on the exact route only."""
    return count_crashes(spark, base, replace(CURRENT, crash_match="exact"))


def recount_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Severity recounts for requested exact routes and milepost ranges."""
    t = Inputs(spark, base)
    return K.recount_intervals(t.count_corrections, t.crash_reports, t.road_sections).select(
        "LRSID", "BeginLogMile", "EndLogMile", *COUNTS
    )


def apply_corrections(spark: SparkSession, base: str, table: str = "section_crash_counts") -> DataFrame:
    """Section counts with manual recounts applied, written in place of the old table."""
    t = Inputs(spark, base)
    sections = _year_sections(t).select("HWYSectionsSK", "LRSID", "BeginLogMile", "EndLogMile")
    counted = K.attach_section_counts(sections, K.counts_by_section(t.crash_reports))
    current = replace_table(counted, table)
    recounts = K.recount_intervals(t.count_corrections, t.crash_reports, t.road_sections)
    corrected = K.apply_corrections(current, recounts)
    return replace_table(corrected, table).select(
        "HWYSectionsSK", "LRSID", "BeginLogMile", "EndLogMile", *COUNTS, "Corrected"
    )


def correction_report(spark: SparkSession, base: str) -> DataFrame:
    """What became of each requested recount: applied, no crash, or no segment."""
    t = Inputs(spark, base)
    segments = R.segment_ids(S.collapse_segments(t.road_sections, t.parish_ref), key=S.SEGMENT_ORDER, out=S.SEGMENT_KEY)
    counts = K.count_crashes(segments, t.crash_reports, t.road_sections, key=S.SEGMENT_KEY)
    recounts = K.recount_intervals(t.count_corrections, t.crash_reports, t.road_sections)
    counted = segments.select(S.SEGMENT_KEY, "LRSID", "BeginLogMile", "EndLogMile").join(counts, S.SEGMENT_KEY)
    return K.correction_report(counted, t.count_corrections, recounts)


def crash_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Every crash report by year and outcome: counted on segments, or why it isn't."""
    t = Inputs(spark, base)
    return W.crash_outcomes(S.collapse_segments(t.road_sections, t.parish_ref), t.crash_reports, t.road_sections)


def hot_spots(spark: SparkSession, base: str) -> DataFrame:
    """The 0.3-mile stretch with most crashes on each local road."""
    t = Inputs(spark, base)
    return W.hot_spots(S.collapse_segments(t.road_sections, t.parish_ref), t.crash_reports, t.road_sections)


# ---------------------------------------------------------------- enrichment

def enrich_segments(spark: SparkSession, base: str) -> DataFrame:
    """Class description and owning parish and district by route prefix."""
    t = Inputs(spark, base)
    enriched = roads.with_parish_prefix(_main_line(t)).transform(E.attach_class, t.highway_class_ref)
    return E.attach_ownership(enriched, t.parish_ref).select(
        "HWYSectionsSK", "LRSID", "LRSIDParishCode", "HighwayClassCode", "HighwayClassDescription",
        "ParishOwnership", "DOTDDistrictOwnership",
    )


def class_direction(spark: SparkSession, base: str) -> DataFrame:
    """Travel directions per highway class."""
    return E.class_direction(Inputs(spark, base).highway_class_ref)


def attach_direction_owner(spark: SparkSession, base: str) -> DataFrame:
    """Direction by class and owning parish name by route prefix."""
    t = Inputs(spark, base)
    out = E.attach_direction_owner(_main_line(t), t.highway_class_ref, t.parish_ref)
    return out.select("HWYSectionsSK", "LRSID", "HighwayClassCode", "Direction", "OwnershipParish")


def resolve_parish_lists(spark: SparkSession, base: str) -> DataFrame:
    """Earlier rule: parish names per route looked up after grouping."""
    t = Inputs(spark, base)
    return E.resolve_parish_lists(_local(t), t.parish_ref)


# ---------------------------------------------------------------- audits and quality

def _audit(spark: SparkSession, base: str, fn) -> DataFrame:
    roadway = Inputs(spark, base).road_sections
    current = roadway.filter(F.col("YEAR") == CURRENT.year)
    comparison = roadway.filter(F.col("YEAR") == CURRENT.comparison_year)
    return fn(current, comparison)


def audit_districts(spark: SparkSession, base: str) -> DataFrame:
    """Route/district pairs of the current inventory unknown to the comparison year."""
    return _audit(spark, base, Q.audit_districts)


def audit_parishes(spark: SparkSession, base: str) -> DataFrame:
    """Route/parish pairs of the current inventory unknown to the comparison year."""
    return _audit(spark, base, Q.audit_parishes)


def coverage_faults(spark: SparkSession, base: str) -> DataFrame:
    """Gaps and overlaps of the local inventory, with the study crashes inside them."""
    t = Inputs(spark, base)
    return W.coverage_faults(_local_with_parish(t), t.crash_reports, t.road_sections)


def inventory_changes(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of local road added, removed or reclassified since the comparison year."""
    t = Inputs(spark, base)
    previous = roads.local_roads(t.road_sections, replace(CURRENT, year=CURRENT.comparison_year))
    return W.inventory_changes(previous, _local(t))


def short_segments(spark: SparkSession, base: str) -> DataFrame:
    """Local sections no longer than 150 ft, banded at 50 ft."""
    out = Q.short_segments(_local(Inputs(spark, base)))
    return out.select("HWYSectionsSK", "LRSID", "BeginLogMile", "EndLogMile", "SegmentLength", "LengthBand")


def short_segment_share(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of local sections at most 50 ft and 150 ft long."""
    return Q.short_segment_share(_local(Inputs(spark, base)))


def short_segment_flags(spark: SparkSession, base: str) -> DataFrame:
    """Very short sections of watched routes touching their neighbours."""
    t = Inputs(spark, base)
    watched = roads.restrict_routes(_year_sections(t), t.route_watchlist)
    return Q.short_segment_flags(watched).select(
        "HWYSectionsSK", "LRSID", "BeginLogMile", "EndLogMile", "SegmentLength", "Behind", "Forward", "SegPos"
    )


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Not-null, width, order and key violations of inventory and crashes."""
    t = Inputs(spark, base)
    return Q.check_constraints(t.road_sections, t.crash_reports)


def profile_columns(spark: SparkSession, base: str) -> DataFrame:
    """Type and non-null count of every inventory and crash column."""
    t = Inputs(spark, base)
    return Q.profile_columns(t.raw("road_sections"), "road_sections").unionByName(
        Q.profile_columns(t.raw("crash_reports"), "crash_reports")
    )


def crash_report_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Case numbers received more than once, and whether their rows conflict."""
    return Q.crash_report_duplicates(Inputs(spark, base).crash_reports)


# ---------------------------------------------------------------- model

def split_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Local sections sorted into scorable, missing-traffic and rejected."""
    return _local(Inputs(spark, base)).select("HWYSectionsSK", "AADT", "SegmentLength", M.exposure().alias("Exposure"))


def crash_rates(spark: SparkSession, base: str) -> DataFrame:
    """Five-year totals and rates per year and per mile-year."""
    rated = _scorable_with_counts(Inputs(spark, base)).transform(M.severity_totals).transform(M.crash_rates, CURRENT.years)
    return rated.select("HWYSectionsSK", "TL_5y", "FI_5y", "FSM_5y", "TLCpY", "TLCpMpY", "FICpY", "FICpMpY")


def attach_spf(spark: SparkSession, base: str, how: str = "left") -> DataFrame:
    """Crash-model coefficients by class; segments without a model kept (left)."""
    t = Inputs(spark, base)
    return M.attach_spf(_main_line(t), t.spf_coefficients, how).select("HWYSectionsSK", "HighwayClassCode", *SPF_OUT)


def attach_spf_inner(spark: SparkSession, base: str) -> DataFrame:
    """Earlier rule: segments whose class has no model row drop."""
    return attach_spf(spark, base, how="inner")


def spf_predict(spark: SparkSession, base: str) -> DataFrame:
    """Predicted five-year crashes from traffic and length."""
    t = Inputs(spark, base)
    scorable, _, _ = M.split_exposure(_local(t))
    out = M.attach_spf(scorable, t.spf_coefficients).transform(M.spf_predict, CURRENT.years)
    return out.select("HWYSectionsSK", "PredTL", "PredTLpMpY", "PredFI", "PredFIpMpY")


def gamma_limits(spark: SparkSession, base: str) -> DataFrame:
    """20th and 80th gamma percentiles around the predicted crash rate."""
    t = Inputs(spark, base)
    scorable, _, _ = M.split_exposure(_local(t))
    out = M.attach_spf(scorable, t.spf_coefficients, with_quantiles=True).transform(M.gamma_limits)
    return out.select("HWYSectionsSK", "PSI_Limit_TL_Low", "PSI_Limit_TL", "PSI_Limit_FI_Low", "PSI_Limit_FI")


def eb_expected(spark: SparkSession, base: str) -> DataFrame:
    """Empirical-Bayes expected crash rate and excess over the prediction."""
    return _scored(Inputs(spark, base)).select("HWYSectionsSK", "Expected_TL", "TLCr_Delta", "Expected_FI", "FICr_Delta")


def loss_grade(spark: SparkSession, base: str) -> DataFrame:
    """LOSS 1-4 grades for total and fatal-injury crashes."""
    return _scored(Inputs(spark, base)).select("HWYSectionsSK", "HighwayClassCode", "TL_LOSS", "FI_LOSS")


def fit_spf(spark: SparkSession, base: str) -> DataFrame:
    """Crash-model coefficients of each class, fitted to its segments' five-year crashes."""
    return fitting.fit_models(_segment_table(Inputs(spark, base)))


def spf_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative residuals of the crash models over traffic, with their limits."""
    t = Inputs(spark, base)
    scorable, _, _ = M.split_exposure(_segment_table(t))
    return fitting.residuals(M.score(scorable, t.spf_coefficients))


def rank_excess(spark: SparkSession, base: str) -> DataFrame:
    """Per-class ranks by excess crashes, ties sharing the mean rank."""
    ranked = R.rank_excess(_scored_once(Inputs(spark, base)))
    return ranked.select("HWYSectionsSK", "HighwayClassCode", "TLCr_Delta", "TL_Rank", "FICr_Delta", "FI_Rank")


def rank_excess_ordinal(spark: SparkSession, base: str) -> DataFrame:
    """Earlier ranking: positions per class, 0 for classes on the no-rank list."""
    cfg = replace(CURRENT, spf_join="inner", rank_method="ordinal", no_rank_classes=LEGACY.no_rank_classes)
    ranked = R.rank_excess(_scored_once(Inputs(spark, base), cfg), cfg=cfg)
    return ranked.select("HWYSectionsSK", "HighwayClassCode", "TL_Rank", "FI_Rank")


def hpsi_shortlist(spark: SparkSession, base: str, table: str = "hpsi_shortlist") -> DataFrame:
    """Shortlist of graded sections, ranked per class, written as a table."""
    shortlist = P.hpsi_filter(_scored_once(Inputs(spark, base))).transform(R.hpsi_rank)
    out = shortlist.select("HWYSectionsSK", "LRSID", "HighwayClassCode", "FSM_5y", "FICr_Delta", "FI_LOSS", "HPSI_Rank")
    return replace_table(out, table)


def append_unscored(spark: SparkSession, base: str, table: str = "section_full_list") -> DataFrame:
    """Scored sections plus those with unknown traffic, written as a table."""
    t = Inputs(spark, base)
    sections = K.attach_section_counts(_local(t), K.counts_by_section(t.crash_reports))
    scorable, missing, _ = M.split_exposure(sections)
    scored = M.score(scorable, t.spf_coefficients)
    full = P.append_unscored(scored, S.with_totals(missing))
    out = full.select("HWYSectionsSK", "Exposure", "TL_5y", "FI_5y", "TLCpY", "TLCpMpY", "PredTL", "TL_LOSS")
    return replace_table(out, table)


def report_order(spark: SparkSession, base: str) -> DataFrame:
    """Positions in report order: class as a number, then location."""
    return R.report_positions(_year_sections(Inputs(spark, base))).select("HWYSectionsSK", "HighwayClassCode", "Position")


def crashes_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Sections and total crashes per highway class description."""
    t = Inputs(spark, base)
    sections = K.attach_section_counts(_local(t), K.counts_by_section(t.crash_reports))
    return P.crashes_by_class(sections, t.highway_class_ref)


def crashes_by_parish(spark: SparkSession, base: str) -> DataFrame:
    """Routes and total crashes per combination of parishes a route runs through."""
    t = Inputs(spark, base)
    sections = K.attach_section_counts(_local_with_parish(t), K.counts_by_section(t.crash_reports))
    routes = sections.groupBy("LRSID").agg(
        F.array_sort(F.collect_set("ParishDescription")).alias("Parishes"),
        F.sum("TotalCrashes").alias("TotalCrashes"),
    )
    return P.crashes_by_parish(routes)


# ---------------------------------------------------------------- end to end

def _segment_table(t: Inputs, cfg=CURRENT) -> DataFrame:
    segments = S.collapse_segments(t.road_sections, t.parish_ref, cfg)
    return S.segment_crash_table(segments, t.crash_reports, t.road_sections, t.highway_class_ref, t.parish_ref, cfg)


def segment_crash_table(spark: SparkSession, base: str) -> DataFrame:
    """Segments with five-year crash counts, ID, class description and owner."""
    return _segment_table(Inputs(spark, base))


def segment_crash_table_half_open(spark: SparkSession, base: str) -> DataFrame:
    """The segment table with a crash on a shared boundary counted only in the later segment."""
    return _segment_table(Inputs(spark, base), replace(CURRENT, bounds="half_open"))


def corrected_segment_table(spark: SparkSession, base: str) -> DataFrame:
    """The segment table with manual recounts applied."""
    t = Inputs(spark, base)
    return S.corrected_segment_table(_segment_table(t), t.count_corrections, t.crash_reports, t.road_sections)


def psi_list(spark: SparkSession, base: str) -> DataFrame:
    """Full screening list, scored, graded, ranked, in report order."""
    t = Inputs(spark, base)
    return S.psi_list(_segment_table(t), t.spf_coefficients)


def hpsi_list(spark: SparkSession, base: str) -> DataFrame:
    """High-priority shortlist in report order."""
    t = Inputs(spark, base)
    return S.hpsi_list(S.score_list(_segment_table(t), t.spf_coefficients))


def hpsi_changes(spark: SparkSession, base: str) -> DataFrame:
    """New, dropped and kept segments of the shortlist since the study period a year earlier."""
    t = Inputs(spark, base)
    segments = S.collapse_segments(t.road_sections, t.parish_ref)
    return S.hpsi_changes(segments, t.crash_reports, t.road_sections, t.highway_class_ref, t.parish_ref, t.spf_coefficients)


def legacy_screening(spark: SparkSession, base: str) -> DataFrame:
    """The full list of the screening under the earlier rules, in report order."""
    t = Inputs(spark, base)
    scored = S.legacy_score_list(t.road_sections, t.crash_reports, t.parish_ref, t.spf_coefficients)
    return P.order_for_report(scored, key=S.SEGMENT_KEY)


LEGACY_LIST = [
    "LRSID", "HighwayClassCode", "RouteNameFull", "BeginLogMile", "EndLogMile", "SegmentLength", "AADT", "FSM_5y", "FICr_Delta", "FI_LOSS", "HPSI_Rank",
]


def legacy_hpsi_list(spark: SparkSession, base: str, table: str = "legacy_hpsi_list") -> DataFrame:
    """High-priority shortlist of the screening under the earlier rules, written as a table."""
    t = Inputs(spark, base)
    scored = S.legacy_score_list(t.road_sections, t.crash_reports, t.parish_ref, t.spf_coefficients)
    shortlist = S.hpsi_list(scored, LEGACY, key="RouteNameFull")
    return replace_table(shortlist.select(*LEGACY_LIST), table)


def screening_run(spark: SparkSession, base: str, prefix: str = "screening") -> DataFrame:
    """Whole batch run: segments, segment table, full list and shortlist, each
    written as a table (the later steps read the written tables, so each step's
    lineage is cut).  Returns the full list."""
    t = Inputs(spark, base)
    segments = replace_table(S.collapse_segments(t.road_sections, t.parish_ref), f"{prefix}_segments")
    table = replace_table(
        S.segment_crash_table(segments, t.crash_reports, t.road_sections, t.highway_class_ref, t.parish_ref),
        f"{prefix}_segment_table",
    )
    full = replace_table(S.score_list(table, t.spf_coefficients), f"{prefix}_psi_list")
    replace_table(S.hpsi_list(full), f"{prefix}_hpsi_list")
    return P.order_for_report(full, key=S.SEGMENT_KEY)



def export_lists_by_class(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The full list written as workbooks, one per highway class (several when a
    class exceeds one part), rows in report order; returns the manifest."""
    t = Inputs(spark, base)
    full = S.score_list(_segment_table(t), t.spf_coefficients)
    target = folder or output_folder(spark, f"psi_lists_by_class-{uuid.uuid4().hex[:12]}")
    order = [F.col(c).asc_nulls_last() for c in ("LRSID", "BeginLogMile", "EndLogMile", S.SEGMENT_KEY)]
    manifest = write_workbooks(full, target, by="HighwayClassCode", order_by=order)
    return replace_table(manifest, "psi_list_workbooks")


# ---------------------------------------------------------------- streams

def crash_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-section crash counts kept current from the crash reports read as a stream."""
    return crash_counts.crash_counts_stream(spark, base)


def late_report_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Late crash reports per load day, from the crash reports read as a stream."""
    return late_reports.late_report_monitor(spark, base)
