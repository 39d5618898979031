"""Operators on embeddings against brute force, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadrisk.llm import hard_negatives, whitening
from roadrisk.llm.vectors import usable, whole_numbers

SCHEMA = "vec_id long, embedding array<float>, label int, x string, score string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    made = [(k, [float(v) for v in rng.normal(size=6) * [1, 2, 0.5, 1, 3, 1]], int(rng.integers(3)), "own", "own") for k in range(150)]
    made += [(k, made[7][1], made[k % 5][2], None, None) for k in range(150, 190)]  # one vector many times: scores tie
    odd = [None, [], [None] * 6, [1.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5, [0.0] * 6]
    return made + [(200 + k, v, 1, "own", "own") for k, v in enumerate(odd)] + [(300, made[0][1], None, "own", "own")]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def good(rows):
    return {r[0]: np.float32(r[1]).astype(float) for r in rows if r[1] and len(r[1]) == 6 and all(v is not None and math.isfinite(v) for v in r[1])}


def test_only_comparable_vectors_are_usable(spark, vectors, rows):
    assert {r.vec_id for r in usable(vectors).collect()} == set(good(rows))
    assert usable(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whitening_equals_the_covariance_of_distinct_vectors(spark, vectors, rows):
    usables = usable(vectors).withColumn("x", whole_numbers("embedding", 64, 1_000_000))
    found = whitening.fit(usables, components=4)
    x = {k: np.floor(64 * v).astype(int) + 1_000_000 for k, v in good(rows).items()}
    distinct = np.unique(list(x.values()), axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert found.n == len(distinct) and found.identity_error < 1e-9
    np.testing.assert_allclose(found.variances, values[::-1][:4], rtol=1e-9)
    done = {r.vec_id: r for r in whitening.whiten(usables, found).collect()}
    assert set(done) == set(x) and done[0].score == "own"
    for k, v in x.items():
        expected = (v - distinct.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        np.testing.assert_allclose(np.abs(done[k].whitened), np.abs(expected), atol=1e-6)
        assert done[k].deviation == sum((found.n * int(a) - int(s)) ** 2 for a, s in zip(v, distinct.sum(0)))


def test_whitening_of_very_large_numbers_stays_exact(spark):
    shift = 10**12
    table = [([a + shift, b * 2**30],) for a, b in [(0, 1), (2, 0), (4, 1), (6, 4)]]
    found = whitening.fit(spark.createDataFrame(table, "x array<long>"))
    cov = np.cov(np.array([[a - shift, b] for (a, b), in table], float).T, bias=True)
    assert found.total == pytest.approx(np.trace(cov), rel=1e-12)


def test_directions_without_variance_and_empty_tables_give_no_axes(spark):
    one = spark.createDataFrame([([5, 5],), ([5, 5],)], "x array<long>")
    found = whitening.fit(one)
    assert found.n == 1 and len(found.variances) == 0
    assert whitening.whiten(one, found).first().whitened == []
    assert whitening.fit(one.limit(0)) is None


@pytest.mark.parametrize("at_once", [20_000, 4])
def test_hard_negatives_equal_brute_force(vectors, rows, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS", at_once)
    table = usable(vectors.filter("label is not null")).withColumn("vector", whole_numbers("embedding", 256))
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    labels = {r[0]: r[2] for r in rows if r[2] is not None}
    v = {k: np.floor(256 * x).astype(int) for k, x in good(rows).items() if k in labels}
    expected = set()
    for a in (k for k in v if k % 10 == 0):
        score = {k: int(v[a] @ x) for k, x in v.items()}
        order = sorted((k for k in v if k != a), key=lambda k: (-score[k], k))
        for p in [k for k in order if labels[k] == labels[a]][:3]:
            hard = [k for k in order if labels[k] != labels[a] and 30 * score[p] <= 100 * score[k] <= 90 * score[p]][:4]
            expected |= {(a, p, i + 1, k, score[p], score[k]) for i, k in enumerate(hard)}
    got = [tuple(r) for r in found.select("anchor", "positive", "rank", "negative", "positive_score", "negative_score").collect()]
    assert len(expected) > 50 and len(got) == len(expected) and set(got) == expected


def test_no_vectors_have_no_negatives(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>, label int")
    assert hard_negatives.mine(empty, F.col("vec_id") % 10 == 0).count() == 0
