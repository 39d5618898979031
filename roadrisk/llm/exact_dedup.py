"""Exact duplicates against a persistent index of text digests.

The index is a catalog table with one row per distinct text seen so far,
bucketed and sorted by digest.  New documents are reduced to one row per
digest, anti-joined with the index (a sort-merge join that does not shuffle
the index) and appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.staging import new_name
from roadrisk.sources.sinks import cut_lineage

DIGEST = "text_sha256"


def deduplicate(docs: DataFrame, index: str, key: str = "doc_id", text: str = "text", buckets: int = 64) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, after
    adding its new texts to the table ``index`` (created if it does not exist).

    Texts are equal when their bytes are; a null text equals an empty one.  Of
    equal texts in ``docs`` the largest key stays, unless an earlier call has
    indexed the text: then that call's key stays.  ``group_size`` counts the
    rows of ``docs`` with that text.  Rows that share the staying key are all
    kept, and repeating a call after a failure gives the same decisions.
    """
    spark = docs.sparkSession
    digest = F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256)
    groups = cut_lineage(
        docs.select(digest.alias(DIGEST), F.col(key).alias("keep_id"))
        .groupBy(DIGEST)
        .agg(F.max("keep_id").alias("keep_id"), F.count("*").alias("group_size")),
        "digests",
    )
    new = groups.select(DIGEST, "keep_id")
    if spark.catalog.tableExists(index):
        new = new.join(spark.table(index), DIGEST, "left_anti")
    new.repartition(buckets, DIGEST).write.mode("append").format("parquet").bucketBy(buckets, DIGEST).sortBy(
        DIGEST
    ).saveAsTable(index)
    found = cut_lineage(groups.drop("keep_id").join(spark.table(index), DIGEST), "kept")
    rows = docs.drop("keep_id", "group_size", "kept", DIGEST) if key != "keep_id" else docs
    return (
        rows.withColumn(DIGEST, digest).join(found, DIGEST).withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id")))
    )


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one that stays."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    result = deduplicate(docs, new_name("exact_digests"))
    return result.select("doc_id", "keep_id", "group_size", "kept", DIGEST)
