"""Streaming reads of the screening inputs.

A stream reads a folder of Parquet files with the declared schema (a
streaming file source never infers one).  ``pathGlobFilter`` picks one
table's files out of a folder that holds several tables, which also lets a
single ``<name>.parquet`` file be read as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.schemas import TABLES
from roadrisk.sources.sinks import replace_table
from roadrisk.sources.tables import nan_to_null


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str = "crash_reports",
    files: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of table ``name`` found in ``folder``.

    ``files`` is the file-name glob (default ``<name>.parquet``; use ``*`` for
    a folder that holds only this table's files).  Files are taken oldest
    first, ``files_per_trigger`` per micro-batch when given.
    """
    reader = spark.readStream.schema(TABLES[name]).option("pathGlobFilter", files or f"{name}.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return nan_to_null(reader.parquet(folder))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_table(result: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Bring the catalog table ``table`` up to date with the aggregated stream ``result``.

    Processes everything available now.  Each micro-batch replaces the table
    with the complete current result.  The checkpoint folder records source
    offsets and operator state (in RocksDB, so it may exceed an executor's
    memory): a later run continues where this one stopped and never counts a
    file twice.  Returns the table, empty if nothing has arrived yet.
    """
    spark = result.sparkSession

    def replace(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table)

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        writer = result.writeStream.outputMode("complete").foreachBatch(replace)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], result.schema)
    spark.catalog.refreshTable(table)
    return spark.table(table)
