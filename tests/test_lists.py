"""Published lists: report order, shortlist membership, side outputs."""

from __future__ import annotations

import pytest

from roadrisk import jobs
from roadrisk.plans import screening as S
from roadrisk.sources.tables import Inputs


@pytest.fixture(scope="module")
def lists(spark, small):
    t = Inputs(spark, small)
    table = S.segment_crash_table(S.collapse_segments(t.road_sections, t.parish_ref), t.crash_reports,
                                  t.road_sections, t.highway_class_ref, t.parish_ref)
    scored = S.score_list(table, t.spf_coefficients).cache()
    return table, scored, S.psi_list(table, t.spf_coefficients), S.hpsi_list(scored)


def class_sort_key(code):
    return (0, int(code), "") if code is not None and code.isdigit() else (1, 0, code or "")


def test_full_list_is_in_report_order(lists):
    _, _, psi, _ = lists
    rows = psi.select("HighwayClassCode", "LRSID", "BeginLogMile", "EndLogMile", "ID").collect()
    keys = [(class_sort_key(r[0]), r[1], r[2], r[3], r[4]) for r in rows]
    assert keys == sorted(keys)


def test_shortlist_is_a_ranked_subset_of_the_full_list(lists):
    _, scored, _, hpsi = lists
    full = {r.ID: r for r in scored.collect()}
    short = hpsi.collect()
    assert short, "the shortlist should have rows on the small tables"
    keys = [(class_sort_key(r.HighwayClassCode), r.HPSI_Rank) for r in short]
    assert keys == sorted(keys)
    for r in short:
        assert r.FSM_5y >= 5 and r.FI_LOSS == "LOSS 4"
        assert full[r.ID].TL_Rank == r.TL_Rank and full[r.ID].FI_Rank == r.FI_Rank


def test_every_segment_is_scored_appended_or_rejected(lists):
    table, scored, _, _ = lists
    rows = table.collect()
    kept = {r.ID for r in scored.collect()}
    for r in rows:
        if r.AADT is None or (r.AADT > 0 and r.SegmentLength is not None and r.SegmentLength > 0):
            assert r.ID in kept
        else:
            assert r.ID not in kept


def test_segment_ids_are_consecutive(lists):
    table, _, _, _ = lists
    ids = sorted(r.ID for r in table.select("ID").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_half_open_counts_never_exceed_closed(spark, small):
    closed = {r.ID: r.TotalCrashes for r in jobs.segment_crash_table(spark, small).collect()}
    half = {r.ID: r.TotalCrashes for r in jobs.segment_crash_table_half_open(spark, small).collect()}
    assert closed.keys() == half.keys()
    assert all(half[k] <= closed[k] for k in closed)
    assert sum(half.values()) < sum(closed.values())


def test_audits_are_empty_when_the_years_agree(spark, small):
    roadway = Inputs(spark, small).road_sections
    current = roadway.filter("YEAR = 2022")
    from roadrisk.operators import quality as Q

    assert Q.audit_districts(current, current).count() == 0
    assert Q.audit_parishes(current, current).count() == 0


def test_lists_do_not_depend_on_the_number_of_partitions(spark, small):
    from .helpers import canonical

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(
                (canonical(jobs.psi_list(spark, small).collect()), canonical(jobs.hpsi_list(spark, small).collect()))
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
