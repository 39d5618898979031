"""Whitening of embeddings, from exact variances only.

The covariance of two dimensions follows from three variances (polarisation):

    2 cov(a, b) = var(a + b) - var(a) - var(b)

so one pass adds up the squares of every centred dimension and of every sum of
two dimensions.  Vectors are whole numbers and the sums exact, so the result
does not depend on the order of rows, and nothing cancels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.vectors import matrix, usable, whole_numbers
from roadrisk.sources.sinks import cut_lineage

SCALE, OFFSET = 64, 1_000_000
EXACT = 1 << 24  # below this, the squares of a batch fit 64 bits with room to spare
DEGENERATE = 1e-12  # share of the largest variance under which a direction has none


@dataclass
class Whitening:
    """What ``fit`` learned from ``n`` distinct vectors: the sum of each dimension,
    unit axes (one a line) with the variance along each, and the variance of all."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean, without rounding large numbers on the way."""
        near = np.array([round(s / self.n) for s in self.sums], np.int64)
        rest = np.array([(s - self.n * int(m)) / self.n for s, m in zip(self.sums, near)])
        return (x - near) - rest

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variances)[:, None]).T

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum of (n * x - sum)^2 over the dimensions; null where it exceeds a long."""
        far = x * self.n - np.array(self.sums, np.int64)
        fits = (far.astype(float) ** 2).sum(1) < 9.2e18
        return pa.array((far * far).sum(1), pa.int64(), mask=~fits)


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sums over all rows of the numbers that ``measure`` returns for a batch.

    Each task passes on one row for each number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            values = pa.array([str(v) for v in total] if kind != "double" else total)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), values], names=["at", "value"])

    sent = "double" if kind == "double" else "string"
    rows = vectors.mapInArrow(add, f"at long, value {sent}").groupBy("at").agg(F.sum(F.col("value").cast(kind)).alias("value"))
    return [r.value for r in sorted(rows.collect(), key=lambda r: r["at"])]


def _squares(near: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Squares of the centred dimensions, then of the sums of each with those after it."""

    def measure(x: np.ndarray) -> np.ndarray:
        y = x - near
        if np.abs(y).max() >= EXACT:
            y = y.astype(object)
        pairs = [((y[:, i : i + 1] + y[:, i + 1 :]) ** 2).sum(0) for i in range(y.shape[1] - 1)]
        return np.concatenate([(y * y).sum(0), *pairs]).astype(object)

    return measure


def fit(vectors: DataFrame, x: str = "x", components: int = 16) -> Whitening | None:
    """The whitening of the distinct vectors in ``x`` (arrays of longs, all of one length).

    At most ``components`` axes are kept, by falling variance, and none without
    variance.  Copies of a vector count once.  None if there is no vector.
    """
    distinct = cut_lineage(vectors.select(x).distinct(), "distinct-vectors")
    sums = _totals(distinct, lambda v: np.append(v.astype(object).sum(0), len(v)), "decimal(38,0)")
    if not sums:
        return None
    *sums, n = map(int, sums)
    near = [round(s / n) for s in sums]
    rest = [s - n * m for s, m in zip(sums, near)]  # what is left of each sum after centring
    squares = iter(map(int, _totals(distinct, _squares(np.array(near, np.int64)), "decimal(38,0)")))
    size = len(sums)
    own = [n * next(squares) - rest[i] ** 2 for i in range(size)]  # n^2 times each variance
    cov = np.diag([v / n**2 for v in own])
    for i in range(size):
        for j in range(i + 1, size):
            both = n * next(squares) - (rest[i] + rest[j]) ** 2
            cov[i, j] = cov[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    values, axes = np.linalg.eigh(cov)
    order = [k for k in np.argsort(-values) if values[k] > DEGENERATE * max(values.max(), 0)][:components]
    found = Whitening(n, sums, axes[:, order].T, values[order], float(np.trace(cov)))
    if order:
        # Measured on the whitened vectors themselves, not derived from the matrix above.
        k = len(order)
        moments = _totals(distinct, lambda v: (found.project(v).T @ found.project(v)).ravel(), "double")
        found.identity_error = float(np.abs(np.reshape(moments, (k, k)) / n - np.eye(k)).max())
    return found


def whiten(vectors: DataFrame, whitening: Whitening, x: str = "x") -> DataFrame:
    """``vectors`` with ``deviation`` (see ``Whitening``) and ``whitened``, the
    coordinates along each axis over their standard deviation."""

    @F.arrow_udf("deviation long, whitened array<double>")
    def apply(column: pa.Array) -> pa.Array:
        values = matrix(column) if len(column) else np.zeros((0, len(whitening.sums)), np.int64)
        found = whitening.project(values)
        ends = pa.array(np.arange(len(column) + 1, dtype=np.int32) * found.shape[1])
        lists = pa.ListArray.from_arrays(ends, pa.array(found.ravel(), pa.float64()))
        return pa.StructArray.from_arrays([whitening.deviation(values), lists], names=["deviation", "whitened"])

    done = vectors.withColumn("__done", apply(F.col(x)))
    return done.withColumns({"deviation": F.col("__done.deviation"), "whitened": F.col("__done.whitened")}).drop("__done")


RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every usable embedding along the 16 axes of most variance, one row for each axis."""
    rows = usable(spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding"))
    rows = rows.select("vec_id", whole_numbers("embedding", SCALE, OFFSET).alias("x"))
    found = fit(rows)
    if found is None or not len(found.variances):
        return spark.createDataFrame([], RESULT)
    explained = F.array(*[F.lit(float(v / found.total)) for v in found.variances])
    return whiten(rows, found).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )
