"""End-to-end jobs without reference SQL: checked by their defining properties."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from roadrisk import jobs
from roadrisk.config import LEGACY
from roadrisk.operators import crashes as K
from roadrisk.sources.tables import Inputs


def test_legacy_screening_ranks_are_ordinal_and_zero_for_unranked_classes(spark, small):
    full = jobs.legacy_screening(spark, small).toPandas()
    assert len(full) > 0
    modelled = {r.HwyClassCode for r in Inputs(spark, small).spf_coefficients.collect()}
    assert set(full["HighwayClassCode"]) <= modelled
    for cls, group in full.groupby("HighwayClassCode"):
        if cls in LEGACY.no_rank_classes:
            assert (group["TL_Rank"] == 0).all() and (group["FI_Rank"] == 0).all()
        else:
            assert sorted(group["TL_Rank"]) == list(range(1, len(group) + 1))
    assert full["AADT"].notna().all()


def test_corrected_table_changes_only_requested_segments(spark, small):
    table = {r.ID: r for r in jobs.segment_crash_table(spark, small).collect()}
    corrected = jobs.corrected_segment_table(spark, small).collect()
    assert len(corrected) == len(table)
    t = Inputs(spark, small)
    recounts = {
        (r.LRSID, r.BeginLogMile, r.EndLogMile): r
        for r in K.recount_intervals(t.count_corrections, t.crash_reports, t.road_sections).collect()
    }
    for row in corrected:
        key = (row.LRSID, row.BeginLogMile, row.EndLogMile)
        if key in recounts:
            assert row.Corrected and row.TotalCrashes == recounts[key].TotalCrashes
        else:
            assert not row.Corrected and row.TotalCrashes == table[row.ID].TotalCrashes


def test_class_export_writes_every_row_once(spark, small, scratch_dir):
    spark.conf.set("roadrisk.output.dir", scratch_dir)
    try:
        manifest = jobs.export_lists_by_class(spark, small).collect()
    finally:
        spark.conf.unset("roadrisk.output.dir")
    full = jobs.psi_list(spark, small)
    assert sum(m.Rows for m in manifest) == full.count()
    assert {m.Group for m in manifest} == {r[0] for r in full.select("HighwayClassCode").distinct().collect()}
    assert len(glob.glob(f"{scratch_dir}/*/*/*.xlsx")) == len(manifest)


def test_batch_run_writes_each_step_and_returns_the_full_list(spark, small):
    full = jobs.screening_run(spark, small, prefix="run_check")
    short = spark.table("run_check_hpsi_list")
    assert full.count() == spark.table("run_check_psi_list").count()
    assert short.count() > 0
    ids = {r.ID for r in full.select("ID").collect()}
    assert {r.ID for r in short.select("ID").collect()} <= ids
    assert spark.table("run_check_segments").agg(F.sum("SubsectionCount")).first()[0] > 0


@pytest.mark.parametrize("job", ["profile_columns", "check_constraints"])
def test_quality_reports_cover_both_tables(spark, odd, job):
    tables = {r.TableName for r in getattr(jobs, job)(spark, odd).collect()}
    assert tables == {"road_sections", "crash_reports"}


def test_segment_ids_do_not_depend_on_input_order(spark, odd):
    from roadrisk.plans import screening as S

    from .helpers import canonical

    t = Inputs(spark, odd)
    first = S.legacy_collapse_segments(t.road_sections, t.parish_ref)
    shuffled = S.legacy_collapse_segments(t.road_sections.repartition(11).sortWithinPartitions(F.rand(3)), t.parish_ref)
    assert canonical(first.collect()) == canonical(shuffled.collect())


def test_class_export_round_trips_every_value(spark, small, scratch_dir):
    from pyspark.sql.types import ArrayType, StringType, StructField, StructType

    from roadrisk.plans import screening as S
    from roadrisk.sources.workbooks import read_workbooks

    from .helpers import canonical

    spark.conf.set("roadrisk.output.dir", scratch_dir)
    try:
        manifest = jobs.export_lists_by_class(spark, small).collect()
    finally:
        spark.conf.unset("roadrisk.output.dir")
    t = Inputs(spark, small)
    full = S.score_list(jobs._segment_table(t), t.spf_coefficients)
    flat = full.withColumns(
        {f.name: F.to_json(f.name) for f in full.schema.fields if isinstance(f.dataType, ArrayType)}
    )
    schema = StructType(
        [StructField(f.name, StringType() if isinstance(f.dataType, ArrayType) else f.dataType) for f in full.schema]
    )
    folder = manifest[0].Path.rsplit("/", 2)[0]
    back = read_workbooks(spark, f"{folder}/*/*.xlsx", schema, source_column=None)
    assert canonical(back.collect()) == canonical(flat.collect())
