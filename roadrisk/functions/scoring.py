"""Column expressions of the crash model: safety performance functions,
empirical-Bayes blending, screening limits and LOSS grades.

For a measure ``m`` ("TL" total crashes, "FI" fatal and injury crashes) with
segment length L, study years YS and class coefficients Y, m_B1..m_B4, m_OD:

    Pred     = L * YS * Y * (B4 + B1 * AADT^B2 / (AADT^B2 + B3^B2))
    rate     = Pred / L / YS
    w        = 1 / (1 + Pred / (OD * L))
    Expected = (w * Pred + (1 - w) * observed) / L / YS
    Delta    = Expected - rate

The screening limits are the 20th and 80th percentiles of a gamma
distribution with shape OD and scale rate / OD (see ``gamma``).  Every
division is a ``try_divide`` and NaN is turned into NULL, so a bad input
yields NULL rather than an error or a NaN that would compare as larger
than any number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURES = ("TL", "FI")
GRADES = ("LOSS 1", "LOSS 2", "LOSS 3", "LOSS 4")


def _no_nan(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def spf_shape(m: str, aadt: str = "AADT") -> Column:
    """B4 + B1 * AADT^B2 / (AADT^B2 + B3^B2): crashes per mile-year per unit of Y."""
    a_b2 = _no_nan(F.pow(F.col(aadt), F.col(f"{m}_B2")))
    b3_b2 = _no_nan(F.pow(F.col(f"{m}_B3"), F.col(f"{m}_B2")))
    return F.col(f"{m}_B4") + F.try_divide(F.col(f"{m}_B1") * a_b2, a_b2 + b3_b2)


def spf_rate(m: str, aadt: str = "AADT") -> Column:
    """Predicted crashes per mile-year straight from the model: Y * shape."""
    return F.col("Y") * spf_shape(m, aadt)


def predicted(m: str, years: float, length: str = "SegmentLength", aadt: str = "AADT") -> Column:
    """Predicted crashes over the study period: L * YS * Y * shape."""
    return F.col(length) * F.lit(years) * F.col("Y") * spf_shape(m, aadt)


def per_mile_year(value: Column, years: float, length: str = "SegmentLength") -> Column:
    """value / L / YS; NULL where the length is unknown or not positive."""
    return F.when(
        F.col(length) > 0,
        F.try_divide(F.try_divide(value, F.col(length)), F.lit(years)),
    )


def eb_weight(m: str, length: str = "SegmentLength") -> Column:
    return F.try_divide(
        F.lit(1.0),
        F.lit(1.0) + F.try_divide(F.col(f"Pred{m}"), F.col(f"{m}_OD") * F.col(length)),
    )


def eb_expected(m: str, observed: str, years: float, length: str = "SegmentLength") -> Column:
    w = eb_weight(m, length)
    blended = w * F.col(f"Pred{m}") + (F.lit(1.0) - w) * F.col(observed)
    return per_mile_year(blended, years, length)


def gamma_limit(m: str, quantile_col: str, rate: Column | None = None) -> Column:
    """Unit-scale gamma quantile times the scale rate / OD; NULL unless both are positive."""
    r = spf_rate(m) if rate is None else rate
    od = F.col(f"{m}_OD")
    return F.when((r > 0) & (od > 0), F.try_divide(r, od) * F.col(quantile_col))


def loss_grade(expected: Column, rate: Column, low: Column, high: Column) -> Column:
    """LOSS 4 above the upper limit, 3 above the prediction, 2 above the lower
    limit, else 1.  Equality takes the lower grade; a NULL operand makes a test
    false, so missing limits fall through to LOSS 1."""
    return (
        F.when(expected > high, F.lit("LOSS 4"))
        .when(expected > rate, F.lit("LOSS 3"))
        .when(expected > low, F.lit("LOSS 2"))
        .otherwise(F.lit("LOSS 1"))
    )
