"""Quantiles of the unit-scale gamma distribution.

Spark has no gamma quantile function.  The quantile is linear in the scale
(Q(p; shape, scale) = scale * Q(p; shape, 1)), and the shape of a screening
limit is a class coefficient, so only a handful of distinct shapes exist.
They are solved here on the (small) coefficient table with an Arrow-batched
pandas UDF, and the result is joined to segments and multiplied by the
per-segment scale in the JVM.

The solver bisects log(x) on the regularised lower incomplete gamma
function P(a, x), evaluated by its power series below a + 1 and by a
continued fraction for the upper tail above it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_EPS = 1e-17
_TINY = 1e-300
_MAX_TERMS = 100_000


def regularized_lower_gamma(a: float, x: float) -> float:
    """P(a, x) for a > 0, x >= 0."""
    if x <= 0.0:
        return 0.0
    log_prefix = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        for n in range(1, _MAX_TERMS):
            term *= x / (a + n)
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        else:
            raise ArithmeticError(f"P({a}, {x}) did not converge in {_MAX_TERMS} terms")
        return min(1.0, total * math.exp(log_prefix))
    # Modified Lentz continued fraction for Q(a, x).
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_TERMS):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < _TINY:
            d = _TINY
        c = b + an / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    else:
        raise ArithmeticError(f"P({a}, {x}) did not converge in {_MAX_TERMS} terms")
    return max(0.0, 1.0 - math.exp(log_prefix) * h)


def unit_gamma_quantile(shape: float, p: float) -> float | None:
    """x such that P(shape, x) = p; None for a shape or p outside the domain."""
    if shape is None or p is None:
        return None
    if not (shape > 0.0) or not (0.0 < p < 1.0) or math.isinf(shape):
        return None
    hi = max(1.0, shape)
    while regularized_lower_gamma(shape, hi) < p:
        hi *= 2.0
    lo_log, hi_log = math.log(_TINY), math.log(hi)
    for _ in range(400):
        mid = 0.5 * (lo_log + hi_log)
        if mid == lo_log or mid == hi_log:
            break
        if regularized_lower_gamma(shape, math.exp(mid)) < p:
            lo_log = mid
        else:
            hi_log = mid
    return math.exp(hi_log)


@pandas_udf(DoubleType())
def _unit_gamma_quantile_udf(shape: pd.Series, p: pd.Series) -> pd.Series:
    cache: dict[tuple[float, float], float | None] = {}
    out = np.empty(len(shape), dtype="float64")
    for i, (a, q) in enumerate(zip(shape.to_numpy(dtype="float64"), p.to_numpy(dtype="float64"))):
        if np.isnan(a) or np.isnan(q):
            out[i] = np.nan
            continue
        key = (float(a), float(q))
        if key not in cache:
            cache[key] = unit_gamma_quantile(*key)
        value = cache[key]
        out[i] = np.nan if value is None else value
    return pd.Series(out)


def unit_gamma_quantile_col(shape: str | Column, p: float) -> Column:
    """Column: unit-scale gamma quantile at probability ``p``; NULL outside the domain.

    Meant for a table with one row per crash model, not for a fact table.
    """
    s = F.col(shape) if isinstance(shape, str) else shape
    value = _unit_gamma_quantile_udf(s.cast("double"), F.lit(float(p)))
    return F.when(s > 0, F.nanvl(value, F.lit(None).cast("double")))
