"""Checks and rounding shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector can be compared with the others.

    Left out are null vectors, vectors with a null or non-finite entry, and those
    of another length than most vectors have (of equally frequent lengths the
    longest counts).
    """
    finite = F.forall(
        F.col(vector), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < F.lit(float("inf")))
    )
    found = vectors.filter(F.col(vector).isNotNull()).filter(finite)
    length = F.size(vector)
    usual = found.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.filter(length == (usual["length"] if usual else 0))


def whole_numbers(vector: str, scale: int, offset: int = 0) -> Column:
    """The vector as longs: floor(scale * entry) + offset."""
    return F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * scale).cast("long") + F.lit(offset).cast("long"))


def matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    """A list column without nulls, all of one length, as a matrix with one line for each row."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(kind, copy=False)
