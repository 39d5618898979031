"""End-to-end screening: inventory and crashes to graded, ranked lists.

    collapse_segments    local sections -> merged segments
    segment_crash_table  segments -> crash counts, ID, class and owner
    score_list           segment table -> model, limits, EB, grades, ranks
    psi_list             the full list in report order
    hpsi_list            the high-priority shortlist in report order

Each step is a lazy DataFrame; nothing is collected to the driver.  The
legacy variants are the same functions with ``config.LEGACY``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.config import CURRENT, LEGACY, ScreeningConfig
from roadrisk.operators import collapse as C
from roadrisk.operators import crashes as K
from roadrisk.operators import enrich as E
from roadrisk.operators import model as M
from roadrisk.operators import ranking as R
from roadrisk.operators import reports as P
from roadrisk.operators import roads
from roadrisk.sources.sinks import cut_lineage

SEGMENT_KEY = "ID"
# Columns that, after route and mileposts, order merged segments uniquely:
# under the earlier rule one stretch may hold segments of several names.
SEGMENT_ORDER = ["HighwayClassCode", "RouteNames", "AADT", "SegmentLength", "SubsectionCount"]


def local_sections(roadway: DataFrame, parishes: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """Local sections of the year, with parish names; unknown parishes drop
    before merging, leaving a gap."""
    return roads.local_roads(roadway, cfg).transform(roads.attach_parish, parishes)


def collapse_segments(roadway: DataFrame, parishes: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """Merge touching local sections of similar traffic into segments."""
    return C.collapse(local_sections(roadway, parishes, cfg), cfg)


def resolve_segment_parishes(segments: DataFrame, parishes: DataFrame, key: str = SEGMENT_KEY) -> DataFrame:
    """Earlier rule: look up parish names of each segment's codes after merging.

    Unknown codes drop from both lists, and a segment with no known code drops.
    """
    names = parishes.select(F.col("ParishCode").alias("_code"), "ParishDescription").dropDuplicates(["_code"])
    codes = segments.select(key, F.explode("ParishCodes").alias("_code"))
    known = codes.join(names, "_code", "inner")
    lists = known.groupBy(key).agg(
        F.array_sort(F.collect_set("_code")).alias("ParishCodes"),
        F.array_sort(F.collect_set("ParishDescription")).alias("Parishes"),
    )
    return segments.drop("ParishCodes", "Parishes").join(lists, key, "inner")


def legacy_collapse_segments(roadway: DataFrame, parishes: DataFrame, cfg: ScreeningConfig = LEGACY) -> DataFrame:
    """Earlier merge: previous-only imputation, runs split by route name, unknown
    traffic never matching, neighbours by begin milepost only; parish names
    looked up after merging; each segment carries the route's sequence field."""
    merged = C.collapse(roads.local_roads(roadway, cfg), cfg)
    # The earlier rule carried the route's sequence field with each segment.
    merged = merged.withColumn("LRSIDSequence", F.substring("LRSID", 16, 3))
    with_ids = R.segment_ids(merged, key=SEGMENT_ORDER, out=SEGMENT_KEY)
    return resolve_segment_parishes(with_ids, parishes)


def segment_crash_table(
    segments: DataFrame,
    crashes: DataFrame,
    roadway: DataFrame,
    classes: DataFrame | None,
    parishes: DataFrame,
    cfg: ScreeningConfig = CURRENT,
) -> DataFrame:
    """Segments with study crash counts by severity, a deterministic ``ID`` in
    route and milepost order, class description and owning parish/district.

    Crashes are placed on the direction-neutral route (``cfg.crash_match``)
    with closed or half-open mileposts (``cfg.bounds``); counts are by
    segment ID, so two segments never fuse.
    """
    with_ids = segments if SEGMENT_KEY in segments.columns else R.segment_ids(segments, key=SEGMENT_ORDER, out=SEGMENT_KEY)
    counts = K.count_crashes(with_ids, crashes, roadway, cfg, key=SEGMENT_KEY)
    table = with_ids.drop("SubsectionCount", "ParishCodes").join(counts, SEGMENT_KEY, "inner")
    if classes is not None:
        table = E.attach_class(table, classes)
    if cfg.ownership_join:
        table = E.attach_ownership(table, parishes)
    return table


def corrected_segment_table(segment_table: DataFrame, corrections: DataFrame, crashes: DataFrame, roadway: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """The segment table with manual recounts applied where route and both
    mileposts match a request exactly."""
    recounts = K.recount_intervals(corrections, crashes, roadway, cfg)
    return K.apply_corrections(segment_table, recounts)


def with_totals(segments: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    return segments.transform(M.severity_totals).transform(M.crash_rates, cfg.years)


def score_list(segment_table: DataFrame, spf: DataFrame, cfg: ScreeningConfig = CURRENT, key: str = SEGMENT_KEY) -> DataFrame:
    """Score, grade and rank scorable segments; append NULL-traffic ones unscored.

    Rows with zero or negative traffic, or with traffic but no positive
    length, appear in neither (see ``model.split_exposure``).  The segment
    table is staged first, so the actions below never recompute it.
    """
    # Ranking and the final sort run several actions: read the table once.
    table = cut_lineage(segment_table, "segment-table")
    scorable, missing, _ = M.split_exposure(table)
    scored = M.score(scorable, spf, cfg).transform(R.rank_excess, "HighwayClassCode", key, cfg)
    if not cfg.keep_unscored:
        return scored
    return P.append_unscored(scored, with_totals(missing, cfg))


def psi_list(segment_table: DataFrame, spf: DataFrame, cfg: ScreeningConfig = CURRENT, key: str = SEGMENT_KEY) -> DataFrame:
    """The full screening list in report order (class as a number, then location)."""
    return P.order_for_report(score_list(segment_table, spf, cfg, key), key=key)


def hpsi_list(scored: DataFrame, cfg: ScreeningConfig = CURRENT, key: str = SEGMENT_KEY) -> DataFrame:
    """The shortlist with ``HPSI_Rank`` per class, in report order.  TL_Rank and
    FI_Rank keep their full-list values."""
    shortlist = P.hpsi_filter(scored, cfg).transform(R.hpsi_rank, "HighwayClassCode", key)
    return P.order_for_report(shortlist, rank="HPSI_Rank", key=key)


def hpsi_changes(
    segments: DataFrame, crashes: DataFrame, roadway: DataFrame, classes: DataFrame, parishes: DataFrame, spf: DataFrame, cfg: ScreeningConfig = CURRENT
) -> DataFrame:
    """The shortlist compared with that of the study period one year earlier.

    Both use the same segments and models; the crashes of both periods are
    counted in one pass and scored as one table.
    """
    year = 10_000
    periods = {"current": (cfg.first_date, cfg.last_date), "previous": (cfg.first_date - year, cfg.last_date - year)}
    with_ids = R.segment_ids(segments, key=SEGMENT_ORDER, out=SEGMENT_KEY)
    counts = K.count_periods(with_ids, crashes, roadway, periods, cfg, SEGMENT_KEY)
    table = with_ids.join(counts, SEGMENT_KEY).transform(E.attach_class, classes).transform(E.attach_ownership, parishes)
    scorable, _, _ = M.split_exposure(table)
    keys = [SEGMENT_KEY, "LRSID", "HighwayClassCode", "BeginLogMile", "EndLogMile"]
    scored = cut_lineage(M.score(scorable, spf, cfg).select(*keys, "Period", "FSM_5y", "FI_LOSS", "FICr_Delta"), "periods")
    listed = R.hpsi_rank(P.hpsi_filter(scored, cfg), ["Period", "HighwayClassCode"], SEGMENT_KEY).select(SEGMENT_KEY, "Period", "HPSI_Rank")
    rows = scored.join(listed.select(SEGMENT_KEY).distinct(), SEGMENT_KEY, "left_semi").join(listed, [SEGMENT_KEY, "Period"], "left")
    of = lambda period, c: F.max(F.when(F.col("Period") == period, F.col(c)))
    both = rows.groupBy(*keys).agg(*[of(p, c).alias(name + c) for c in ("HPSI_Rank", "FSM_5y", "FI_LOSS") for p, name in (("current", ""), ("previous", "Previous"))])
    status = F.when(F.col("PreviousHPSI_Rank").isNull(), "new").when(F.col("HPSI_Rank").isNull(), "dropped").otherwise("kept")
    return both.select(*keys[1:], status.alias("Status"), "HPSI_Rank", "PreviousHPSI_Rank", "FSM_5y", "PreviousFSM_5y", "FI_LOSS", "PreviousFI_LOSS")


def legacy_score_list(
    roadway: DataFrame, crashes: DataFrame, parishes: DataFrame, spf: DataFrame, cfg: ScreeningConfig = LEGACY
) -> DataFrame:
    """The whole chain under the earlier rules: previous-only imputation,
    name-split runs, exact-route crash matching, inner model join, ordinal
    ranks with the no-rank classes at 0, unscored rows dropped."""
    segments = legacy_collapse_segments(roadway, parishes, cfg)
    table = segment_crash_table(segments, crashes, roadway, None, parishes, cfg)
    return score_list(table, spf, cfg)
