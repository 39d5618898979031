"""From raw documents to a training mix in tokens.

Every stage takes the documents that the stage before it kept.  Stages return
the columns of ``documents`` as they came; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import bpe_codec, exact_dedup, mixing, near_dedup, toxicity
from roadrisk.llm.staging import new_name
from roadrisk.sources.sinks import cut_lineage


BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def _bound_batches(spark: SparkSession) -> None:
    """From here on, the session sends texts to Python in batches of 4 MB.

    By default a batch is 10,000 rows, which for long texts can be gigabytes.  A
    value that the session has already stays.
    """
    if spark.conf.get(BATCH, None) is None:
        spark.conf.set(BATCH, str(4 << 20))


def _without(docs: DataFrame, dropped: DataFrame, keys: list[str]) -> DataFrame:
    """``docs`` without the rows whose keys are in ``dropped``.

    Those are few as a rule, and written first, so that Spark knows their size
    and can send them to the documents instead of shuffling every text.
    """
    return docs.join(cut_lineage(dropped, "dropped"), keys, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the lexicon learned from the labelled ones calls toxic.

    Null and empty texts stay.
    """
    _bound_batches(spark)
    lexicon = toxicity.fit(docs, toxicity.training_labels(spark, sf_dir))
    # In one column, the others can't be replaced by the scores, and the text travels once.
    others = F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("others")
    scored = toxicity.score(docs.select("text", others), lexicon).filter("predicted = 0")
    return scored.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the newest document of each text; null and empty texts are one text."""
    found = exact_dedup.deduplicate(docs.select("doc_id", "text"), new_name("pipeline_digests"))
    dropped = found.filter("not kept").select("doc_id", F.col(exact_dedup.DIGEST).alias("__digest"))
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    return _without(docs.withColumn("__digest", digest), dropped, ["doc_id", "__digest"]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares at least 0.8 of its 5-word shingles.

    Texts without words stay.
    """
    _bound_batches(spark)
    found = near_dedup.near_duplicates(docs.select("doc_id", "text"))
    return _without(docs, found.filter("not kept").select("doc_id"), ["doc_id"]).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents of each source as often as its target weight asks for.

    A null source is a source of its own.  Texts without words add nothing to a
    mix of words and are left out.
    """
    return mixing.take(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the text they decode to (null: no ids, empty)."""
    _bound_batches(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe_codec.encode(docs, tokenizer, keep=["doc_id", "source"], decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
