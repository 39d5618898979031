"""Table sinks: replacing a table keeps it readable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadrisk.sources.sinks import replace_table

from .helpers import canonical

SCHEMA = "k bigint, n bigint"


def test_replace_table_can_rewrite_from_itself(spark):
    first = replace_table(spark.createDataFrame([(1, 1), (2, 2)], SCHEMA), "sink_check")
    again = replace_table(first.withColumn("n", F.col("n") + 1), "sink_check")
    assert sorted(map(tuple, again.collect())) == [(1, 2), (2, 3)]


def test_stage_keeps_a_result_for_several_actions_and_releases_it(spark):
    from roadrisk.sources.sinks import stage

    df = spark.range(100).withColumn("twice", F.col("id") * 2)
    with stage(df, "staged_numbers") as kept:
        assert kept.is_cached
        assert spark.sql("SELECT count(*) FROM staged_numbers").first()[0] == 100
        assert kept.agg(F.sum("twice")).first()[0] == 9900
    assert not kept.is_cached
    assert not spark.catalog.tableExists("staged_numbers")


def test_lists_round_trip_through_json_text(spark):
    from roadrisk.functions.lists import encode_list, explode_list

    df = spark.createDataFrame([(1, ["", "OAK A", 'say "hi"', "Élan"])], "k int, names array<string>")
    text = df.select("k", encode_list("names").alias("json"))
    assert text.first().json == '["","OAK A","say \\"hi\\"","Élan"]'
    back = text.select("k", explode_list("json").alias("name")).collect()
    assert [r.name for r in back] == ["", "OAK A", 'say "hi"', "Élan"]


def test_conform_renames_orders_and_casts(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from roadrisk.sources.sinks import conform

    schema = StructType([StructField("Code", StringType()), StructField("Count", LongType())])
    df = spark.createDataFrame([(7, "019")], "n int, c string")
    out = conform(df, schema, {"c": "Code", "n": "Count"})
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
    assert tuple(out.first()) == ("019", 7)


def test_replace_table_keeps_earlier_files_and_survives_a_forgotten_name(spark):
    first = replace_table(spark.createDataFrame([(1, 1)], SCHEMA), "sink_versions")
    first_files = first.inputFiles()
    spark.sql("DROP VIEW sink_versions")  # a new session's catalog would not know the name either
    second = replace_table(spark.createDataFrame([(2, 2)], SCHEMA), "sink_versions")
    assert [tuple(r) for r in second.collect()] == [(2, 2)]
    assert set(first_files).isdisjoint(second.inputFiles())
    assert spark.read.parquet(*first_files).count() == 1


def test_a_failed_write_leaves_the_old_table(spark):
    replace_table(spark.createDataFrame([(1, 1)], SCHEMA), "sink_failure")
    broken = spark.range(1).selectExpr("cast(id as int) AS k", "cast(raise_error('made to fail') as int) AS n")
    with pytest.raises(Exception, match="made to fail"):
        replace_table(broken, "sink_failure")
    assert [tuple(r) for r in spark.table("sink_failure").collect()] == [(1, 1)]


def test_new_columns_replace_the_old_in_one_step(spark):
    old = replace_table(spark.createDataFrame([(1, 1)], SCHEMA), "sink_columns")
    broken = spark.range(1).selectExpr("cast(raise_error('made to fail') as string) AS other")
    with pytest.raises(Exception, match="made to fail"):
        replace_table(broken, "sink_columns")
    assert [tuple(r) for r in spark.table("sink_columns").collect()] == [(1, 1)]
    new = replace_table(old.selectExpr("'x' AS other"), "sink_columns")
    assert new.columns == ["other"] and spark.table("sink_columns").count() == 1
    assert old.count() == 1  # a reader that began before still has its files


def test_a_table_with_data_of_its_own_is_not_replaced(spark):
    spark.range(3).write.saveAsTable("sink_foreign")
    with pytest.raises(ValueError, match="data of its own"):
        replace_table(spark.range(1), "sink_foreign")
    assert spark.table("sink_foreign").count() == 3
