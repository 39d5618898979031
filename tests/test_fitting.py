"""Fitting of crash models, on crashes simulated from known coefficients (made up for the test)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from roadrisk import jobs
from roadrisk.functions.loggamma import log_gamma
from roadrisk.operators import fitting

SCHEMA = "HighwayClassCode string, AADT double, SegmentLength double, Fatal long, Serious long, Minor long, Possible long, PDO long, TotalCrashes long"


def simulated(rng, code, size, b1, b2, b3, b4, od):
    aadt, length = np.exp(rng.uniform(4, 10, size)), rng.uniform(0.1, 2, size)
    mean = 5 * length * (b4 + b1 * aadt**b2 / (aadt**b2 + b3**b2))
    n = rng.poisson(rng.gamma(od * length, mean / (od * length)))
    minor = rng.binomial(n, 0.3)
    return [(code, float(a), float(s), 0, 0, int(f), 0, int(t - f), int(t)) for a, s, t, f in zip(aadt, length, n, minor)]


def log_likelihood(rows, b1, b2, b3, b4, od):
    total = 0.0
    for _, aadt, length, _, _, minor, _, _, n in rows:
        mean = 5 * length * (b4 + (b1 / (1 + (b3 / aadt) ** b2) if b1 else 0))
        size = od * length
        total += math.lgamma(n + size) - math.lgamma(size) - math.lgamma(n + 1) + size * math.log(size / (size + mean)) + n * math.log(mean / (size + mean))
    return total


def test_log_gamma_and_its_derivatives():
    z = np.array([1e-6, 0.3, 1.0, 2.5, 8.0, 1e4])
    value, first, second = log_gamma(z)
    np.testing.assert_allclose(value, [math.lgamma(x) for x in z], rtol=1e-12, atol=1e-12)
    step = 1e-4 * z
    np.testing.assert_allclose(first, (log_gamma(z + step)[0] - log_gamma(z - step)[0]) / (2 * step), rtol=1e-5)
    np.testing.assert_allclose(second, (log_gamma(z + step)[1] - log_gamma(z - step)[1]) / (2 * step), rtol=1e-5)


def test_known_coefficients_are_recovered(spark):
    rng = np.random.default_rng(11)
    truth = {"a": (8.0, 1.5, 3000.0, 0.5, 2.0), "b": (0.0, 1.0, 1.0, 2.0, 5.0)}
    rows = {code: simulated(rng, code, 4000, *values) for code, values in truth.items()}
    unusable = [(None, 10.0, 1.0, 0, 0, 0, 0, 9, 9), ("a", None, 1.0, 0, 0, 0, 0, 9, 9), ("a", 10.0, 0.0, 0, 0, 0, 0, 9, 9), ("quiet", 10.0, 1.0, *[0] * 6)]
    table = spark.createDataFrame([*rows["a"], *rows["b"], *unusable], SCHEMA).repartition(6)
    found = {(r.HighwayClassCode, r.Measure): r for r in fitting.fit_models(table).collect()}
    assert set(found) == {(c, m) for c in "ab" for m in ("TL", "FI")}
    for code, values in truth.items():
        r = found[code, "TL"]
        own = [r.B1, r.B2, r.B3, r.B4, r.OD]
        best = log_likelihood(rows[code], *own)
        allowed = fitting.tolerance(best)
        assert (r.Segments, r.Crashes) == (4000, sum(x[-1] for x in rows[code]))
        assert r.LogLik == pytest.approx(best, abs=1e-4)
        assert best + allowed >= log_likelihood(rows[code], *values)  # at least as likely as the truth
        for i in range(5):
            for factor in (1.01, 0.99):
                moved = [v * factor if k == i else v for k, v in enumerate(own)]
                assert moved[4] > 1000 or log_likelihood(rows[code], *moved) <= best + allowed
    a = found["a", "TL"]
    for aadt in (200, 1000, 3000, 20_000):
        rate = lambda b1, b2, b3, b4: b4 + b1 / (1 + (b3 / aadt) ** b2)
        assert rate(a.B1, a.B2, a.B3, a.B4) == pytest.approx(rate(*truth["a"][:4]), rel=0.15)
    assert a.OD == pytest.approx(2.0, rel=0.15)


def test_nothing_to_fit_gives_an_empty_table(spark):
    assert fitting.fit_models(spark.createDataFrame([], SCHEMA)).count() == 0


def test_residuals_follow_the_definition(spark, small):
    scored = jobs.psi_list(spark, small).toPandas().dropna(subset=["PredTL"])
    rows = jobs.spf_residuals(spark, small).toPandas()
    for (code, measure), group in rows.groupby(["HighwayClassCode", "Measure"]):
        own = scored[scored["HighwayClassCode"] == code]
        away = own[f"{measure}_5y"] - own[f"Pred{measure}"]
        assert sorted(group["Traffic"]) == sorted(set(own["AADT"].astype(int)))
        for r in group.itertuples():
            low = own["AADT"].astype(int) <= r.Traffic
            v, rest = (away[low] ** 2).sum(), (away[~low] ** 2).sum()
            assert r.Segments == low.sum() and r.CumulativeResidual == pytest.approx(away[low].sum(), abs=1e-9)
            assert r.Limit == pytest.approx(2 * math.sqrt(v * rest / (v + rest)) if v + rest else 0, abs=1e-9)
