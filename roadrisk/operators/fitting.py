"""Crash-model coefficients fitted to observed crashes.

For a segment of length L, traffic AADT and n crashes in YS years, n is negative
binomial with mean m and variance m + m^2 / (OD * L), where

    m = YS * L * (B4 + B1 * AADT^B2 / (AADT^B2 + B3^B2))

Each highway class has a model for all crashes and one for fatal and injury
crashes.  All of them are fitted at the same time: a step sums log-likelihood,
gradient and curvature over all segments in one aggregation that combines
map-side, and only these sums (some twenty numbers a model) reach the driver,
which solves for the next coefficients.  Spark has no gamma function, so tasks
evaluate the likelihood with numpy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.config import CURRENT, ScreeningConfig
from roadrisk.functions.loggamma import log_gamma
from roadrisk.functions.scoring import MEASURES
from roadrisk.operators.model import severity_totals
from roadrisk.sources.sinks import cut_lineage, stage

COEFFICIENTS = ["B1", "B2", "B3", "B4", "OD"]
MOST_OD = 1000.0
STEPS = 25  # of each search, before the best one is followed to its end
PERCENT = math.log(1.01)
_BENDS = [(i, j) for i in range(4) for j in range(i, 4)]
_SUMS = ["fit", *[f"g{i}" for i in range(5)], *[f"h{i}{j}" for i, j in _BENDS], "h44"]


def tolerance(log_likelihood: float) -> float:
    """The gain from changing one coefficient by a percent that is too small to matter."""
    return 0.001 + 0.0001 * abs(log_likelihood)


def observations(segments: DataFrame, class_col: str = "HighwayClassCode") -> DataFrame:
    """One row per usable segment and measure: class, Measure, AADT, length and crashes ``n``."""
    usable = segments.filter(F.col(class_col).isNotNull() & (F.col("AADT") > 0) & (F.col("SegmentLength") > 0))
    counts = F.array(*[F.struct(F.lit(m).alias("Measure"), F.col(f"{m}_5y").alias("n")) for m in MEASURES])
    return usable.transform(severity_totals).select(
        F.col(class_col).alias("HighwayClassCode"), F.inline(counts), F.log("AADT").alias("traffic"), F.col("SegmentLength").alias("length")
    )


def _terms(traffic: np.ndarray, length: np.ndarray, n: np.ndarray, model: np.ndarray, years: float) -> np.ndarray:
    """Log-likelihood, gradient and curvature of one model over some segments, summed."""
    b1, b2, b3, b4, od = np.exp(model)
    size, away = od * length, traffic - model[2]
    rise = 1 / (1 + np.exp(np.clip(-b2 * away, -700, 700)))
    bend = years * length * b1 * rise * (1 - rise) * b2
    slopes = np.stack([years * length * b1 * rise, bend * away, -bend, years * length * b4])
    mean = np.maximum(slopes[0] + slopes[3], 1e-300)
    both = size + mean
    (top, top1, top2), (low, low1, low2) = log_gamma(n + size), log_gamma(size)
    thin = -np.log1p(mean / size)  # log(size / (size + mean))
    fit = top - low - log_gamma(n + 1)[0] + size * thin + n * np.log(mean / both)
    slope = top1 - low1 + thin + (mean - n) / both
    curve = top2 - low2 + mean / (size * both) - (mean - n) / both**2
    gradient = slopes @ (size * (n - mean) / (mean * both))
    bends = (slopes * (size / (mean * both))) @ slopes.T
    return np.array([fit.sum(), *gradient, (size * slope).sum(), *(bends[i, j] for i, j in _BENDS), -(size * (slope + size * curve)).sum()])


def likelihoods(rows: DataFrame, models: dict[tuple, np.ndarray], years: float) -> dict[tuple, np.ndarray]:
    """Log-likelihood, gradient and curvature of each model, over the logs of its coefficients.

    Keys of ``models`` are (class, measure, number).  The curvature of the mean's
    coefficients is the expected one, that of OD the observed.  Each task passes
    on one row for each model.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            part = batch.to_pandas()
            for own, group in part.groupby(["HighwayClassCode", "Measure"]):
                values = [group[c].to_numpy(float) for c in ("traffic", "length", "n")]
                for key, model in models.items():
                    if key[:2] == own:
                        sums[key] = sums.get(key, 0) + _terms(*values, model, years)
        if sums:
            columns = [pa.array(c) for c in zip(*sums)]
            columns += [pa.array(c) for c in np.stack(list(sums.values())).T]
            yield pa.RecordBatch.from_arrays(columns, names=["HighwayClassCode", "Measure", "model", *_SUMS])

    schema = "HighwayClassCode string, Measure string, model long, " + ", ".join(f"{c} double" for c in _SUMS)
    found = rows.mapInArrow(add, schema).groupBy("HighwayClassCode", "Measure", "model").agg(*[F.sum(c).alias(c) for c in _SUMS])
    return {tuple(r[:3]): np.array(r[3:], float) for r in found.collect()}


@dataclass
class Climb:
    """One search for the best coefficients of a model; ``at`` holds their logs."""

    at: np.ndarray
    sums: np.ndarray | None = None
    damping: float = 0.01
    done: bool = False

    @property
    def fit(self) -> float:
        return -math.inf if self.sums is None else float(self.sums[0])

    def candidates(self) -> list[np.ndarray]:
        """Newton steps with less and more damping."""
        if self.sums is None:
            return [self.at]
        return [np.clip(self.at + self._step(self.damping * k), LEAST, MOST) for k in DAMPINGS]

    def _step(self, damping: float) -> np.ndarray:
        gradient, curve = self.sums[1:6], np.zeros((5, 5))
        for value, (i, j) in zip(self.sums[6:], [*_BENDS, (4, 4)]):
            curve[i, j] = curve[j, i] = value
        curve[4, 4] = max(curve[4, 4], abs(gradient[4]), 1e-6)
        # A coefficient at its bound stays there while the gradient points outwards.
        free = np.flatnonzero(~((self.at <= LEAST) & (gradient < 0) | (self.at >= MOST) & (gradient > 0)))
        step, curve = np.zeros(5), curve[np.ix_(free, free)]
        step[free] = np.linalg.solve(curve + np.diag(damping * np.diag(curve) + 1e-9), gradient[free])
        return np.clip(step, -2, 2)

    def take(self, tried: list[np.ndarray], found: list[np.ndarray]) -> None:
        """Moves to the best candidate if it is better, else looks closer by."""
        top = max(range(len(tried)), key=lambda k: found[k][0] if np.isfinite(found[k]).all() else -math.inf)
        if found[top][0] > self.fit:
            self.at, self.sums = tried[top], found[top]
            self.damping = max(self.damping / 10, 1e-6)
            self.done = self.sums[1:6] @ self._step(1e-6) < 0.1 * tolerance(self.fit)
        else:
            self.damping *= 100
            self.done = self.damping > 1e6


DAMPINGS = (0.1, 1.0, 10.0)
LEAST = np.log([1e-12, 1e-3, 1e-3, 1e-12, 1e-9])
MOST = np.log([1e6, 50.0, 1e9, 1e6, MOST_OD])


def _starts(rate: float, traffic: float) -> list[np.ndarray]:
    """Where searches begin: no effect of traffic, and curves that rise at different traffic."""
    curves = [(rate, 1.0, traffic), (rate, 2.0, traffic), (4 * rate, 1.0, traffic + 2)]
    level = [np.array([LEAST[0], 0.0, traffic, math.log(rate), 0.0])]
    return level + [np.array([math.log(b1), math.log(b2), b3, math.log(rate / 4), 0.0]) for b1, b2, b3 in curves]


def fit_models(segments: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """Coefficients of every class and measure with any crash.

    ``segments`` need a class, ``AADT``, ``SegmentLength`` and crash counts by
    severity; those without a class, traffic or length don't count.  Columns:
    HighwayClassCode, Measure, Segments, Crashes, B1 to B4, OD and LogLik.  No
    change of one coefficient by a percent raises LogLik by more than
    ``tolerance``, and no model without an effect of traffic is better.
    """
    # Some fifty passes follow, so the few columns they need stay in memory until the end.
    with stage(cut_lineage(observations(segments), "observations")) as rows:
        return _fit(rows, cfg)


def _fit(rows: DataFrame, cfg: ScreeningConfig) -> DataFrame:
    totals = rows.groupBy("HighwayClassCode", "Measure").agg(
        F.count("*").alias("segments"), F.sum("n").alias("crashes"), F.sum("length").alias("length"), F.avg("traffic").alias("traffic")
    )
    known = {(r[0], r[1]): r for r in totals.filter("crashes > 0").collect()}  # one row for each model
    climbs = {
        (*key, k): Climb(at) for key, r in known.items() for k, at in enumerate(_starts(r.crashes / (cfg.years * r.length), r.traffic))
    }
    for _ in range(STEPS):
        left = {k: c.candidates() for k, c in climbs.items() if not c.done}
        if not left:
            break
        found = likelihoods(rows, {(*k[:2], 10 * k[2] + i): at for k, tried in left.items() for i, at in enumerate(tried)}, cfg.years)
        for key, tried in left.items():
            climbs[key].take(tried, [found[(*key[:2], 10 * key[2] + i)] for i in range(len(tried))])
    best = {key: max((c for k, c in climbs.items() if k[:2] == key), key=lambda c: c.fit) for key in known}
    _polish(rows, best, cfg.years)
    found = [(*key, r.segments, r.crashes, *map(float, np.exp(best[key].at)), best[key].fit) for key, r in known.items()]
    columns = ", ".join(f"{c} double" for c in [*COEFFICIENTS, "LogLik"])
    return rows.sparkSession.createDataFrame(found, f"HighwayClassCode string, Measure string, Segments long, Crashes long, {columns}")


def _polish(rows: DataFrame, best: dict[tuple, Climb], years: float) -> None:
    """Follows the best searches until no coefficient is worth changing.

    Beside further Newton steps, every coefficient alone is tried a percent and
    more up and down, which also gets along where the likelihood has a kink.
    """
    alone = [sign * scale * PERCENT * np.eye(5)[i] for i in range(5) for scale in (1, 6, 36, 150) for sign in (1, -1)]
    left = dict(best)
    while left:
        tries = {key: [*(np.minimum(c.at + move, [*[np.inf] * 4, MOST[4]]) for move in alone), *c.candidates()] for key, c in left.items()}
        found = likelihoods(rows, {(*key, k): at for key, tried in tries.items() for k, at in enumerate(tried)}, years)
        for key, tried in tries.items():
            climb, before = left[key], left[key].fit
            climb.take(tried, [found[(*key, k)] for k in range(len(tried))])
            if climb.fit <= before + 0.3 * tolerance(before):
                del left[key]


def residuals(scored: DataFrame, class_col: str = "HighwayClassCode") -> DataFrame:
    """Cumulative residuals of the crash models over traffic, with their limits.

    One row for each class, measure and whole number of vehicles a day.  A sound
    model's sum of observed minus predicted crashes stays within plus and minus
    ``Limit``.  Segments are added up by traffic first, so a class is never
    gathered: a window sees one row for each traffic volume.
    """
    measures = F.array(*[F.struct(F.lit(m).alias("Measure"), F.col(f"{m}_5y").alias("seen"), F.col(f"Pred{m}").alias("predicted")) for m in MEASURES])
    rows = scored.select(class_col, F.floor("AADT").cast("long").alias("Traffic"), F.inline(measures)).filter("predicted is not null")
    away = F.col("seen") - F.col("predicted")
    sums = rows.groupBy(class_col, "Measure", "Traffic").agg(F.count("*").alias("n"), F.sum(away).alias("away"), F.sum(away * away).alias("square"))
    group = Window.partitionBy(class_col, "Measure").orderBy("Traffic")
    so_far = group.rowsBetween(Window.unboundedPreceding, 0)
    below, above = F.sum("square").over(so_far), F.coalesce(F.sum("square").over(group.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0))
    return sums.withColumns({"V": below, "R": above}).select(
        class_col, "Measure", "Traffic",
        F.sum("n").over(so_far).alias("Segments"),
        F.sum("away").over(so_far).alias("CumulativeResidual"),
        F.coalesce(2 * F.sqrt(F.try_divide(F.col("V") * F.col("R"), F.col("V") + F.col("R"))), F.lit(0.0)).alias("Limit"),
    )
