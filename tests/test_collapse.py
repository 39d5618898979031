"""Segment merge: hand-worked cases of the run rule, and its invariants."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from roadrisk.config import CURRENT, LEGACY
from roadrisk.operators import collapse as C
from roadrisk.operators import roads
from roadrisk.plans import screening as S
from roadrisk.sources.tables import Inputs

from .builders import parishes_df, route, section, sections_df
from .conftest import table_dir
from .helpers import canonical


def merged(spark, rows, cfg=CURRENT):
    out = S.collapse_segments(sections_df(spark, rows), parishes_df(spark), cfg)
    return sorted(
        (r.LRSID, r.HighwayClassCode, r.BeginLogMile, r.EndLogMile, r.SubsectionCount, r.AADT)
        for r in out.collect()
    )


def test_tolerance_is_strict_and_relative_to_the_current_row(spark):
    # 1000 then 1025: |1000 - 1025| / 1025 < 2.5 %, so the second joins the first.
    up = merged(spark, [section(1, 0.0, 1.0, 1000.0), section(2, 1.0, 2.0, 1025.0)])
    assert [r[4] for r in up] == [2]
    # 1025 then 1000: |1025 - 1000| / 1000 = 2.5 % exactly, not below: two segments.
    down = merged(spark, [section(1, 0.0, 1.0, 1025.0), section(2, 1.0, 2.0, 1000.0)])
    assert [r[4] for r in down] == [1, 1]


def test_gap_class_change_and_route_change_start_new_runs(spark):
    rows = [
        section(1, 0.0, 1.0, 500.0),
        section(2, 1.0, 2.0, 500.0),
        section(3, 2.5, 3.0, 500.0),  # gap before it
        section(4, 3.0, 4.0, 500.0, hwy_class="20"),  # class changes
        section(5, 4.0, 5.0, 500.0, lrsid=route(2)),  # another route
    ]
    out = merged(spark, rows)
    assert [(r[2], r[3], r[4]) for r in out] == [(0.0, 2.0, 2), (2.5, 3.0, 1), (3.0, 4.0, 1), (4.0, 5.0, 1)]


def test_unknown_or_zero_traffic_joins_its_predecessor(spark):
    rows = [
        section(1, 0.0, 1.0, 800.0),
        section(2, 1.0, 2.0, 0.0),  # zero: difference counts as 0, joins
        section(3, 2.0, 3.0, 800.0),  # own 800 vs previous 0: infinite difference, new run
    ]
    out = merged(spark, rows)
    assert [(r[2], r[3], r[4]) for r in out] == [(0.0, 2.0, 2), (2.0, 3.0, 1)]
    assert out[0][5] == pytest.approx(400.0)  # unweighted mean of 800 and 0


def test_missing_traffic_is_filled_one_hop_from_original_values(spark):
    rows = [
        section(1, 0.0, 1.0, 600.0),
        section(2, 1.0, 2.0, None),  # filled from 1
        section(3, 2.0, 3.0, None),  # previous is null in the original values; next is null: stays null
        section(4, 3.5, 4.0, None),  # no touching neighbour
    ]
    imputed = C.impute_aadt(sections_df(spark, rows)).select("HWYSectionsSK", "ImputedAADT").collect()
    assert dict((r[0], r[1]) for r in imputed) == {1: 600.0, 2: 600.0, 3: None, 4: None}


def test_sections_with_equal_mileposts_share_a_run(spark):
    rows = [
        section(1, 0.0, 1.0, 100.0),
        section(2, 0.0, 1.0, 900.0),  # same begin and end: peers in the running count
    ]
    flagged = (
        C.impute_aadt(sections_df(spark, rows)).transform(C.neighbour_flags).transform(C.run_ids).collect()
    )
    assert len({r.RunId for r in flagged}) == 1


def test_previous_only_imputation_and_begin_order(spark):
    rows = [section(1, 0.0, 1.0, None), section(2, 1.0, 2.0, 700.0)]
    cfg = replace(CURRENT, impute_sides="previous", order_by_end=False)
    imputed = C.impute_aadt(sections_df(spark, rows), cfg).collect()
    assert {r.HWYSectionsSK: r.ImputedAADT for r in imputed} == {1: None, 2: 700.0}


def test_legacy_rule_splits_runs_by_route_name(spark):
    rows = [
        section(1, 0.0, 1.0, 500.0, name="A"),
        section(2, 1.0, 2.0, 500.0, name="B"),
        section(3, 2.0, 3.0, 500.0, name="A"),
    ]
    cfg = replace(CURRENT, split_by_name=True)
    out = merged(spark, rows, cfg)
    assert sorted((r[2], r[3]) for r in out) == [(0.0, 3.0), (1.0, 2.0)]
    assert [r[4] for r in merged(spark, rows)] == [3]


def test_lists_drop_quotes_and_read_null_as_empty(spark):
    rows = [
        section(1, 0.0, 1.0, 500.0, name='"OAK" ST'),
        section(2, 1.0, 2.0, 500.0, name=None),
    ]
    out = S.collapse_segments(sections_df(spark, rows), parishes_df(spark)).collect()
    assert out[0].RouteNames == ["", "OAK ST"]
    assert out[0].Parishes == ["Alpha"]


@pytest.fixture(scope="module")
def small_segments(spark, small):
    t = Inputs(spark, small)
    local = S.local_sections(t.road_sections, t.parish_ref)
    return t, local


def test_merge_keeps_section_count_and_total_length(spark, small_segments):
    t, local = small_segments
    segments = S.collapse_segments(t.road_sections, t.parish_ref)
    before = local.agg(F.count(F.lit(1)), F.sum(F.col("SegmentLength").cast("decimal(28,12)"))).first()
    after = segments.agg(F.sum("SubsectionCount"), F.sum(F.col("SegmentLength").cast("decimal(28,12)"))).first()
    assert after[0] == before[0]
    assert float(after[1]) == pytest.approx(float(before[1]), abs=1e-9)


def test_larger_tolerance_never_gives_more_segments(spark, small_segments):
    t, _ = small_segments
    counts = [
        S.collapse_segments(t.road_sections, t.parish_ref, replace(CURRENT, tolerance=tol)).count()
        for tol in (0.0, 0.025, 0.05, 0.5)
    ]
    assert counts == sorted(counts, reverse=True)


def test_result_does_not_depend_on_input_partitioning(spark, small_segments):
    t, _ = small_segments
    base = S.collapse_segments(t.road_sections, t.parish_ref)
    shuffled = S.collapse_segments(t.road_sections.repartition(13, "YEAR").sortWithinPartitions(F.rand(7)), t.parish_ref)
    assert canonical(base.collect()) == canonical(shuffled.collect())


def test_legacy_collapse_differs_from_current(spark, small_segments):
    t, _ = small_segments
    current = S.collapse_segments(t.road_sections, t.parish_ref).count()
    legacy = S.legacy_collapse_segments(t.road_sections, t.parish_ref, LEGACY).count()
    assert current != legacy
