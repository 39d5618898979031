"""Typed scans of the screening inputs.

``scan_table`` reads a stored table by catalog name or a Parquet path with
a declared schema, so Catalyst can push filters and column pruning into
the scan.  Double columns have NaN turned into NULL on input (``clean``):
Spark orders NaN above every number, which would otherwise grade a bad row
as the worst segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from roadrisk.schemas import TABLES


def _looks_like_path(name_or_path: str) -> bool:
    return "/" in name_or_path or name_or_path.endswith(".parquet")


def scan_table(spark: SparkSession, name_or_path: str, schema: StructType, clean: bool = True) -> DataFrame:
    """Read a table by catalog name or Parquet path with a declared schema."""
    if _looks_like_path(name_or_path):
        df = spark.read.schema(schema).parquet(name_or_path)
    else:
        df = spark.table(name_or_path).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
    if clean:
        df = nan_to_null(df)
    return df


def nan_to_null(df: DataFrame) -> DataFrame:
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles})


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, base: str, name: str, clean: bool = True) -> DataFrame:
    """Read one of the screening inputs (see ``roadrisk.schemas.TABLES``) under ``base``."""
    return scan_table(spark, table_path(base, name), TABLES[name], clean=clean)


class Inputs:
    """The screening inputs stored as ``<base>/<name>.parquet``, read on demand."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_input(self.spark, self.base, name)
        raise AttributeError(name)

    def raw(self, name: str) -> DataFrame:
        """The table exactly as stored (NaN kept), for profiling."""
        return read_input(self.spark, self.base, name, clean=False)
