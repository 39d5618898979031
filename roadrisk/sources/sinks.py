"""Table and file sinks.

``replace_table`` gives a job's result table its new content under the same
name: the content goes to a new folder, over which the name is a view, so a rerun
replaces the earlier result without overwriting or deleting files.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from roadrisk.functions.lists import encode_list


def conform(df: DataFrame, schema: StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename, then select and cast to ``schema`` (column order included)."""
    if renames:
        df = df.withColumnsRenamed(renames)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def replace_table(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """Give ``name`` in the catalog the content of ``df``, whatever its columns.

    Each call writes a new folder ``<tables>/<name>/<run id>`` and then replaces
    the view ``name``, which reads the newest folder, in one step.  Readers see
    the old content until then, also if the write fails; earlier data is never
    overwritten or deleted, a job may rebuild a result from itself, and a new
    session whose catalog has forgotten the name can still replace it.
    ``<tables>`` is ``roadrisk.output.dir``, else the warehouse folder.  Returns
    a DataFrame reading the written files, which also cuts the lineage of
    everything computed before.  A real table of that name is an error.
    """
    spark = df.sparkSession
    if schema is not None:
        df = conform(df, schema)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        raise ValueError(f"{name} is a table with data of its own; choose another name")
    location = output_folder(spark, f"roadrisk_tables/{name}/{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{location}`")
    return spark.table(name)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row into the new folder ``path`` (an existing folder is
    an error, never overwritten); array columns are written as JSON text."""
    arrays = [f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)]
    if arrays:
        df = df.withColumns({c: encode_list(c) for c in arrays})
    df.write.mode("errorifexists").option("header", True).csv(path)


@contextlib.contextmanager
def stage(df: DataFrame, name: str | None = None) -> Iterator[DataFrame]:
    """Keep an intermediate result for several actions, then release it.

    Persisted (memory and disk, so an evicted block is re-read rather than
    recomputed) and optionally visible to SQL as a temporary view.
    """
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if name:
        kept.createOrReplaceTempView(name)
    try:
        yield kept
    finally:
        if name:
            kept.sparkSession.catalog.dropTempView(name)
        kept.unpersist()


def output_folder(spark: SparkSession, name: str) -> str:
    """Folder for a file export: under ``roadrisk.output.dir`` if set, else under
    the session's warehouse folder (shared storage on a cluster)."""
    base = spark.conf.get("roadrisk.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Without either this is an error: a folder of one machine would not
    survive the loss of an executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return value


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back.

    The result has no lineage before the write, so a lost executor re-reads
    the files instead of recomputing the plan, and later actions (or a
    range partitioner's sampling pass) read the files instead of running
    the plan again.  Unlike an RDD checkpoint, the plan runs only once.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
