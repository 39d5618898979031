"""Crash model: gamma quantiles, predictions, empirical Bayes and grades."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from roadrisk import jobs
from roadrisk.functions.gamma import regularized_lower_gamma, unit_gamma_quantile
from roadrisk.functions.scoring import loss_grade
from roadrisk.operators.model import loss_grades


@pytest.mark.parametrize("p", [0.2, 0.5, 0.8])
def test_gamma_quantile_closed_forms(p):
    # Shape 1 is the exponential distribution.
    assert unit_gamma_quantile(1.0, p) == pytest.approx(-math.log(1 - p), rel=1e-12)
    # Shape 2: P(2, x) = 1 - (1 + x) e^-x.
    x = unit_gamma_quantile(2.0, p)
    assert 1 - (1 + x) * math.exp(-x) == pytest.approx(p, abs=1e-12)


def test_gamma_series_that_does_not_converge_is_an_error():
    with pytest.raises(ArithmeticError):
        regularized_lower_gamma(1e12, 1e12)


@pytest.mark.parametrize("shape", [0.01, 0.136, 0.5, 2.772, 40.0, 900.0])
def test_gamma_quantile_against_the_jvm_incomplete_gamma(spark, shape):
    low, high = unit_gamma_quantile(shape, 0.2), unit_gamma_quantile(shape, 0.8)
    check = spark.range(1).select(
        F.expr(f"reflect('org.apache.commons.math3.special.Gamma', 'regularizedGammaP', {shape!r}D, {low!r}D)").alias("lo"),
        F.expr(f"reflect('org.apache.commons.math3.special.Gamma', 'regularizedGammaP', {shape!r}D, {high!r}D)").alias("hi"),
    ).first()
    assert float(check.lo) == pytest.approx(0.2, abs=1e-9)
    assert float(check.hi) == pytest.approx(0.8, abs=1e-9)
    assert regularized_lower_gamma(shape, high) == pytest.approx(0.8, abs=1e-9)


def test_gamma_quantile_outside_domain_is_none():
    assert unit_gamma_quantile(0.0, 0.2) is None
    assert unit_gamma_quantile(-1.0, 0.2) is None
    assert unit_gamma_quantile(float("inf"), 0.2) is None
    assert unit_gamma_quantile(None, 0.2) is None


def test_grades_take_the_lower_grade_on_equality_and_null_falls_through(spark):
    rows = [
        (5.0, 1.0, 0.5, 4.0),  # above the upper limit
        (4.0, 1.0, 0.5, 4.0),  # equal to the upper limit: LOSS 3
        (1.0, 1.0, 0.5, 4.0),  # equal to the rate: LOSS 2
        (0.5, 1.0, 0.5, 4.0),  # equal to the lower limit: LOSS 1
        (9.0, 1.0, None, None),  # missing limits: rate test still applies
        (None, 1.0, 0.5, 4.0),  # unknown expectation: LOSS 1
    ]
    df = spark.createDataFrame(rows, "e double, r double, lo double, hi double")
    out = [r[0] for r in df.select(loss_grade(F.col("e"), F.col("r"), F.col("lo"), F.col("hi"))).collect()]
    assert out == ["LOSS 4", "LOSS 3", "LOSS 2", "LOSS 1", "LOSS 3", "LOSS 1"]


def test_a_class_without_multiplier_is_blank_or_falls_through_to_the_lowest_grade(spark):
    measures = ", ".join(f"Expected_{m} double, Pred{m}pMpY double, PSI_Limit_{m}_Low double, PSI_Limit_{m} double" for m in ("TL", "FI"))
    rows = [(1.0, *(5.0, 1.0, 0.5, 4.0) * 2), (None, *(None,) * 8)]
    df = spark.createDataFrame(rows, f"Y double, {measures}")
    assert [tuple(r) for r in loss_grades(df).select("TL_LOSS", "FI_LOSS").collect()] == [("LOSS 4",) * 2, ("",) * 2]
    assert [tuple(r) for r in loss_grades(df, False).select("TL_LOSS", "FI_LOSS").collect()] == [("LOSS 4",) * 2, ("LOSS 1",) * 2]


def test_expected_lies_between_prediction_and_observation(spark, small):
    t = jobs.Inputs(spark, small)
    scored = jobs._scored(t).select("TLCpMpY", "PredTLpMpY", "Expected_TL", "FICpMpY", "PredFIpMpY", "Expected_FI")
    for r in scored.collect():
        for obs, pred, exp in ((r.TLCpMpY, r.PredTLpMpY, r.Expected_TL), (r.FICpMpY, r.PredFIpMpY, r.Expected_FI)):
            if None in (obs, pred, exp):
                continue
            assert min(obs, pred) - 1e-9 <= exp <= max(obs, pred) + 1e-9


def test_limits_bracket_and_all_grades_occur(spark, small):
    limits = jobs.gamma_limits(spark, small).collect()
    for r in limits:
        if r.PSI_Limit_TL_Low is not None:
            assert r.PSI_Limit_TL_Low <= r.PSI_Limit_TL
    grades = {r.TL_LOSS for r in jobs.loss_grade(spark, small).collect()}
    assert {"LOSS 1", "LOSS 2", "LOSS 3", "LOSS 4"} <= grades


def test_no_python_evaluation_per_segment_in_scoring(spark, small):
    plan = jobs.eb_expected(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
