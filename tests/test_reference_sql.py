"""Every query that has reference SQL returns exactly what the SQL returns,
on the small tables and on the copy with nulls, repeats and odd values."""

from __future__ import annotations

import pytest

from roadrisk import jobs
from roadrisk.reference_sql import reference_sql, reference_sql_names

from .conftest import INPUT_TABLES, table_dir
from .helpers import canonical, duckdb_tables, spark_rows


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, name, data):
    folder = table_dir(data)
    columns, rows = spark_rows(getattr(jobs, name)(spark, folder))
    result = duckdb_tables(folder, INPUT_TABLES).execute(reference_sql(name))
    expected_columns = [d[0] for d in result.description]
    expected = result.fetchall()
    assert columns == expected_columns
    assert len(rows) == len(expected)
    assert canonical(rows) == canonical(expected)
