"""A section carrying a third of all reports: every row is kept, and the
row-level joins are split by adaptive execution instead of landing in one task."""

from __future__ import annotations

import contextlib

import pytest
from pyspark.sql import functions as F

from roadrisk.config import CURRENT
from roadrisk.operators import crashes as K
from roadrisk.operators import roads
from roadrisk.sources.tables import Inputs

from .builders import crash, crashes_df, route, section, sections_df
from .conftest import table_dir


@contextlib.contextmanager
def sort_merge_joins_with_small_skew_threshold(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.fixture(scope="module")
def skewed(spark):
    t = Inputs(spark, table_dir("sf0.01"))
    reports = t.crash_reports
    busy = (
        K.study_crashes(reports, t.road_sections).groupBy("HWYSectionsAK").count().orderBy(F.desc("count")).first()[0]
    )
    copies = reports.count() // 2
    one = K.period_crashes(reports, CURRENT).limit(1).withColumn("HWYSectionsAK", F.lit(busy))
    extra = one.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).select(*reports.columns)
    return t, reports.unionByName(extra), busy


def test_study_crashes_keep_every_row_of_a_hot_section(spark, skewed):
    t, reports, busy = skewed
    with sort_merge_joins_with_small_skew_threshold(spark):
        df = K.study_crashes(reports, t.road_sections)
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    expected = K.study_crashes(reports, t.road_sections).count()
    assert len(rows) == expected
    assert sum(1 for r in rows if r.HWYSectionsAK == busy) * 3 >= len(rows)
    assert "skew=true" in plan


def test_assign_crashes_with_a_hot_section_matches_the_broadcast_plan(spark, skewed):
    t, reports, _ = skewed
    segments = roads.main_line_sections(t.road_sections)
    plain = K.assign_crashes(segments, reports, t.road_sections).groupBy("HWYSectionsSK").count().collect()
    with sort_merge_joins_with_small_skew_threshold(spark):
        split = K.assign_crashes(segments, reports, t.road_sections).groupBy("HWYSectionsSK").count().collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, plain))


@pytest.mark.parametrize("operator", [K.locate_crashes, K.study_crashes])
def test_crashes_of_a_hot_section_are_not_sorted_to_find_its_route(spark, operator):
    sections = sections_df(spark, [section(1, 0.0, 1.0, 500.0), section(2, 0.0, 1.0, 500.0, lrsid=route(2))])
    keys = [1] * 300 + [2, 2, 3, None]  # section 3 doesn't exist
    reports = crashes_df(spark, [crash(f"C{i}", key, 0.5) for i, key in enumerate(keys)])
    with sort_merge_joins_with_small_skew_threshold(spark):
        df = operator(reports, sections)
        found = sorted((r.StateCaseNumber, r.LRSID) for r in df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    assert found == sorted((f"C{i}", route(key)) for i, key in enumerate(keys) if key in (1, 2))
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan
    assert "Sort" not in plan
