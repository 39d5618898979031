"""Ranks and positions: exact against a brute-force ranking of the job's own
values, and stable when one group holds most rows."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadrisk import jobs
from roadrisk.config import LEGACY
from roadrisk.operators.ranking import average_rank, ordered_positions

from .conftest import table_dir


def brute_average_rank(values: pd.Series) -> pd.Series:
    values = values.round(9)
    known = values.dropna()
    return values.map(
        lambda v: None if pd.isna(v) else 1 + (known > v).sum() + ((known == v).sum() - 1) / 2
    )


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_average_ranks_follow_the_definition(spark, data):
    ranked = jobs.rank_excess(spark, table_dir(data)).toPandas()
    for measure in ("TL", "FI"):
        expected = ranked.groupby("HighwayClassCode", dropna=False)[f"{measure}Cr_Delta"].transform(brute_average_rank)
        got = ranked[f"{measure}_Rank"]
        assert ((got.isna() & expected.isna()) | (got == expected)).all()


def test_mean_ranks_of_a_class_sum_to_n_n_plus_1_over_2(spark, small):
    ranked = jobs.rank_excess(spark, small).toPandas().dropna(subset=["TLCr_Delta"])
    for _, group in ranked.groupby("HighwayClassCode"):
        n = len(group)
        assert group["TL_Rank"].sum() == pytest.approx(n * (n + 1) / 2)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_ordinal_ranks_follow_the_definition(spark, data):
    ranked = jobs.rank_excess_ordinal(spark, table_dir(data)).toPandas()
    scored = jobs._scored(jobs.Inputs(spark, table_dir(data)), jobs.replace(jobs.CURRENT, spf_join="inner"))
    keys = scored.select("HWYSectionsSK", "LRSID", "BeginLogMile", "EndLogMile", "TLCr_Delta").toPandas()
    frame = ranked.merge(keys, on="HWYSectionsSK")
    for cls, group in frame.groupby("HighwayClassCode"):
        if cls in LEGACY.no_rank_classes:
            assert (group["TL_Rank"] == 0).all()
            continue
        order = group.sort_values(
            ["TLCr_Delta", "LRSID", "BeginLogMile", "EndLogMile", "HWYSectionsSK"],
            ascending=[False, True, True, True, True], na_position="last", kind="mergesort",
        )
        assert list(order["TL_Rank"]) == list(range(1, len(order) + 1))


def test_positions_with_one_group_holding_most_rows(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 == 0, F.lit("small")).otherwise(F.lit("hot")).alias("g"),
        (F.col("id") * 7919 % 1000).cast("double").alias("v"),
        F.col("id"),
    )
    out = ordered_positions(df, [F.col("v").desc(), F.col("id").asc()], ["g"], "pos", ranges=16).toPandas()
    for _, group in out.groupby("g"):
        expected = group.sort_values(["v", "id"], ascending=[False, True])
        assert list(expected["pos"]) == list(range(1, len(group) + 1))


def test_average_rank_of_ties(spark):
    df = spark.createDataFrame([(1, "c", 3.0), (2, "c", 2.0), (3, "c", 2.0), (4, "c", 1.0), (5, "c", None)],
                               "k long, g string, v double")
    out = average_rank(df, "v", ["g"], ["k"], "r").toPandas().set_index("k")["r"]
    assert out.to_dict() == pytest.approx({1: 1.0, 2: 2.5, 3: 2.5, 4: 4.0, 5: float("nan")}, nan_ok=True)


def test_shortlist_ranks_by_severe_crashes_then_excess(spark):
    rows = [(1, "c", 7, 0.1), (2, "c", 5, 0.9), (3, "c", 5, 0.4), (4, "d", 6, 0.0)]
    df = spark.createDataFrame(rows, "HWYSectionsSK long, HighwayClassCode string, FSM_5y long, FICr_Delta double")
    df = df.withColumns({"LRSID": F.lit("x"), "BeginLogMile": F.lit(0.0), "EndLogMile": F.lit(1.0)})
    from roadrisk.operators.ranking import hpsi_rank

    out = {r.HWYSectionsSK: r.HPSI_Rank for r in hpsi_rank(df).collect()}
    assert out == {1: 1, 2: 2, 3: 3, 4: 1}


@pytest.mark.parametrize("ranges", [1, 12])
def test_a_tie_group_holding_most_rows_spreads_over_tasks(spark, ranges):
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 100 == 0, F.lit(None)).otherwise(F.lit("hot")).alias("g"),
        F.when(F.col("id") % 5 == 0, F.col("id") % 40).otherwise(F.lit(20)).cast("double").alias("v"),
        "id",
    )
    ranked = average_rank(df, "v", ["g"], ["id"], "r", ranges)
    out = ranked.toPandas()
    assert len(out) == 6000
    expected = out.groupby("g", dropna=False)["v"].transform(brute_average_rank)
    assert (out["r"] == expected).all()
    if ranges > 1:
        tied = ranked.filter("v = 20 and g is not null").groupBy(F.spark_partition_id()).count().collect()
        assert len(tied) > 1 and max(r["count"] for r in tied) < 2500
