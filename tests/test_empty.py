"""Every job runs on empty tables and returns no rows (or an all-zero report)
instead of failing."""

from __future__ import annotations

import pytest

from roadrisk import jobs
from roadrisk.sources.tables import read_input

from .conftest import INPUT_TABLES


@pytest.fixture(scope="module")
def empty_dir(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name in INPUT_TABLES:
        read_input(spark, small, name, clean=False).limit(0).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_reports_on_empty_tables_are_zero(spark, empty_dir):
    checks = jobs.check_constraints(spark, empty_dir).collect()
    assert checks and all(r.Violations == 0 and r.Rows == 0 for r in checks)
    shares = jobs.short_segment_share(spark, empty_dir).collect()
    assert [(r.Short, r.Total, r.Share) for r in shares] == [(0, 0, None), (0, 0, None)]
