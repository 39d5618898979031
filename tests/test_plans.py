"""Plan checks: filters reach the scan, no pair-producing joins, no per-row Python."""

from __future__ import annotations

from roadrisk import jobs


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_local_road_filters_reach_the_parquet_scan(spark, small):
    plan = executed(jobs.local_roads(spark, small))
    assert "PushedFilters: [IsNotNull(YEAR), EqualTo(YEAR,2022)" in plan or "EqualTo(YEAR,2022)" in plan
    assert "IsNull(ControlSection)" in plan


def test_crash_counting_has_no_cartesian_or_nested_loop_join(spark, small):
    for job in (jobs.count_crashes, jobs.segment_crash_table, jobs.assign_crashes):
        plan = executed(job(spark, small))
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_crash_scan_reads_only_needed_columns(spark, small):
    plan = executed(jobs.count_crashes(spark, small))
    scans = [line for line in plan.splitlines() if "crash_reports" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        assert "StateCaseNumber" not in line and "ReportLoadedAt" not in line


def test_scoring_has_no_row_at_a_time_python(spark, small):
    plan = executed(jobs.psi_list(spark, small))
    assert "BatchEvalPython" not in plan
