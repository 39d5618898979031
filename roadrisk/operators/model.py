"""Exposure split, crash-model coefficients, rates, predictions, EB blending and grades.

Everything here is a column expression evaluated inside whole-stage
codegen, except the unit gamma quantiles, which are solved once per
crash-model row on the coefficient table (a fixed dimension of one row per
highway class) and joined to segments with the coefficients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.config import CURRENT, ScreeningConfig
from roadrisk.functions.gamma import unit_gamma_quantile_col
from roadrisk.functions.scoring import (
    MEASURES,
    eb_expected,
    gamma_limit,
    loss_grade,
    per_mile_year,
    predicted,
)
from roadrisk.schemas import SPF_COLUMNS

QUANTILE_COLUMNS = [f"_q_{m}_{side}" for m in MEASURES for side in ("low", "high")]


def exposure(aadt: str = "AADT", length: str = "SegmentLength"):
    """'scorable' (AADT > 0 and length > 0), 'missing' (AADT NULL) or 'rejected'."""
    a, L = F.col(aadt), F.col(length)
    return (
        F.when(a.isNull(), F.lit("missing"))
        .when((a > 0) & (L > 0), F.lit("scorable"))
        .otherwise(F.lit("rejected"))
    )


def split_exposure(segments: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(scorable, missing, rejected): three filters that partition the input."""
    tagged = segments.withColumn("Exposure", exposure())
    return tuple(tagged.filter(F.col("Exposure") == k) for k in ("scorable", "missing", "rejected"))


def spf_table(spf: DataFrame, cfg: ScreeningConfig = CURRENT, with_quantiles: bool = False) -> DataFrame:
    """Coefficient rows, optionally with the unit gamma quantiles of each model's OD."""
    out = spf.select("HwyClassCode", *SPF_COLUMNS)
    if with_quantiles:
        out = out.withColumns(
            {
                f"_q_{m}_{side}": unit_gamma_quantile_col(f"{m}_OD", p)
                for m in MEASURES
                for side, p in (("low", cfg.gamma_low), ("high", cfg.gamma_high))
            }
        )
    return out


def attach_spf(
    segments: DataFrame,
    spf: DataFrame,
    how: str = "left",
    class_col: str = "HighwayClassCode",
    cfg: ScreeningConfig = CURRENT,
    with_quantiles: bool = False,
) -> DataFrame:
    """Join the class's crash-model coefficients (exact text match on the class code).

    ``how="left"`` keeps segments whose class has no model (coefficients NULL);
    ``how="inner"`` drops them.  A row with NULL ``Y`` still joins.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    coeffs = spf_table(spf, cfg, with_quantiles).dropDuplicates(["HwyClassCode"])
    joined = segments.join(coeffs, F.col(class_col) == F.col("HwyClassCode"), how)
    return joined.drop("HwyClassCode")


def severity_totals(df: DataFrame) -> DataFrame:
    """TL_5y (all five severities), FI_5y (fatal to possible injury), FSM_5y (fatal to minor)."""
    fsm = F.col("Fatal") + F.col("Serious") + F.col("Minor")
    return df.withColumns(
        {
            "TL_5y": F.col("TotalCrashes").cast("bigint"),
            "FI_5y": (fsm + F.col("Possible")).cast("bigint"),
            "FSM_5y": fsm.cast("bigint"),
        }
    )


def crash_rates(df: DataFrame, years: float) -> DataFrame:
    """Crashes per year and per mile-year; NULL per mile-year where length is not positive."""
    out = {}
    for m in MEASURES:
        per_year = F.try_divide(F.col(f"{m}_5y").cast("double"), F.lit(years))
        out[f"{m}CpY"] = per_year
        out[f"{m}CpMpY"] = F.when(F.col("SegmentLength") > 0, F.try_divide(per_year, F.col("SegmentLength")))
    return df.withColumns(out)


def spf_predict(df: DataFrame, years: float) -> DataFrame:
    """Pred{m}: predicted crashes over the period; Pred{m}pMpY: per mile-year."""
    out = df
    for m in MEASURES:
        out = out.withColumn(f"Pred{m}", predicted(m, years))
        out = out.withColumn(f"Pred{m}pMpY", per_mile_year(F.col(f"Pred{m}"), years))
    return out


def gamma_limits(df: DataFrame) -> DataFrame:
    """PSI_Limit_{m}_Low and PSI_Limit_{m}: gamma quantiles around the model rate.

    Needs the quantile columns added by ``attach_spf(with_quantiles=True)``.
    """
    return df.withColumns(
        {
            **{f"PSI_Limit_{m}_Low": gamma_limit(m, f"_q_{m}_low") for m in MEASURES},
            **{f"PSI_Limit_{m}": gamma_limit(m, f"_q_{m}_high") for m in MEASURES},
        }
    )


def eb_expected_rates(df: DataFrame, years: float) -> DataFrame:
    """Expected_{m} (EB blend per mile-year) and {m}Cr_Delta (excess over the prediction)."""
    out = df
    for m in MEASURES:
        out = out.withColumn(f"Expected_{m}", eb_expected(m, f"{m}_5y", years))
        out = out.withColumn(f"{m}Cr_Delta", F.col(f"Expected_{m}") - F.col(f"Pred{m}pMpY"))
    return out


def loss_grades(df: DataFrame, blank_unmodelled: bool = True) -> DataFrame:
    """{m}_LOSS grades, blank where the class has no model (``Y`` NULL).

    Without ``blank_unmodelled`` such rows are graded like the others: they
    have no limits, so they fall through to LOSS 1.
    """
    unmodelled = F.col("Y").isNull() & F.lit(blank_unmodelled)
    grades = {
        f"{m}_LOSS": F.when(unmodelled, F.lit("")).otherwise(
            loss_grade(
                F.col(f"Expected_{m}"),
                F.col(f"Pred{m}pMpY"),
                F.col(f"PSI_Limit_{m}_Low"),
                F.col(f"PSI_Limit_{m}"),
            )
        )
        for m in MEASURES
    }
    return df.withColumns(grades)


def score(segments: DataFrame, spf: DataFrame, cfg: ScreeningConfig = CURRENT, class_col: str = "HighwayClassCode") -> DataFrame:
    """Scorable segments with counts to coefficients, rates, predictions, limits,
    expected rates, excess and grades (no ranks)."""
    years = cfg.years
    return (
        segments.transform(severity_totals)
        .transform(crash_rates, years)
        .transform(attach_spf, spf, cfg.spf_join, class_col, cfg, True)
        .transform(spf_predict, years)
        .transform(gamma_limits)
        .transform(eb_expected_rates, years)
        .transform(loss_grades, cfg.blank_unmodelled)
        .drop(*QUANTILE_COLUMNS)
    )
