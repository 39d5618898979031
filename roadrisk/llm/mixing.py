"""Mixing sources to target weights with Sainte-Laguë apportionment.

A mix has a fixed number of equal-sized blocks of words.  Sources, then the
shards of each source, get whole blocks by the highest quotients
target / (2 k + 1).  Within a shard the documents lie in seeded random order,
and every block is taken as often as the quota goes round, the rest by evenly
spaced blocks from a seeded start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm.quality_rules import BLANKS
from roadrisk.sources.sinks import cut_lineage

LIMIT = 3  # times its size that a source or document may be taken
BLOCK = 16  # words
SHARD_ROWS = 20_000


def word_count(text: str) -> Column:
    """Words of a text: blanks squeezed to one, then counted (null: 0)."""
    plain = F.trim(F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), BLANKS, " " * len(BLANKS)))
    squeezed = F.regexp_replace(plain, " {2,}", " ")
    return F.when(plain == "", 0).otherwise(F.length(squeezed) - F.length(F.translate(squeezed, " ", "")) + 1).cast("long")


def targets(sources: DataFrame) -> DataFrame:
    """``sources`` (one row each, with ``source_size`` and ``weight``) with ``target``.

    Targets are proportional to the weights and sum to all sizes, but stop at
    3 times a source's size; what is cut is shared again by weight.
    """
    # Sources reach their limit in the order of size by weight, so the first
    # one that the shared level leaves below its limit settles the level.
    everything = Window.partitionBy(F.lit(1))
    before = everything.orderBy("__ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    limit = LIMIT * F.col("source_size").cast("double")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sources.withColumn("__ratio", limit / F.col("weight"))
        .withColumn("__level", left / sharing)
        .withColumn("__level", F.max(F.when(F.col("__level") <= F.col("__ratio"), F.col("__level"))).over(everything))
        .withColumn("target", F.least(limit, F.coalesce("__level", "__ratio") * F.col("weight")))
        .drop("__ratio", "__level")
    )


def apportion(cells: DataFrame, share: str, within: list[str], name: list[str], seats: str) -> DataFrame:
    """``cells`` with whole ``seats`` that sum to the rounded ``share`` of each group ``within``.

    Seats go to the highest quotients share / (2 k + 1).  Rounding all shares
    by one divisor moves a cell by at most its part of half a seat for each
    cell, so only the quotients that near its own share are ranked.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(1))
    total, own = F.sum(share).over(group), F.col(share)
    reach = (F.when(total > 0, own * F.count("*").over(group) / (2 * total)).otherwise(0.0) + 2).cast("long")
    ranked = cells.withColumns({"__total": F.round(total), "__base": F.greatest(F.lit(0).cast("long"), F.floor(own) - reach), "__reach": reach})
    order = [F.desc("__quotient"), *[F.col(c).asc_nulls_last() for c in name], F.col("__k")]
    offered = (
        ranked.withColumn("__open", F.col("__total") - F.sum("__base").over(group))
        .withColumn("__k", F.explode(F.sequence(F.col("__base"), F.floor(own) + F.col("__reach"))))
        .withColumn("__quotient", own / (2 * F.col("__k") + 1))
        .withColumn("__won", (F.row_number().over(group.orderBy(*order)) <= F.col("__open")).cast("long"))
    )
    return offered.groupBy(*cells.columns).agg((F.first("__base") + F.sum("__won")).alias(seats))


def _chosen(position: Column) -> Column:
    """Words of the extra blocks before a position in the shard.

    ``extra`` of ``blocks`` blocks are chosen, evenly spaced from ``start``.
    """
    block = F.floor(position / BLOCK)
    count = lambda j: F.floor((j + F.col("start")) * F.col("extra") / F.col("blocks")) - F.floor(
        F.col("start") * F.col("extra") / F.col("blocks")
    )
    return BLOCK * count(block) + (position - BLOCK * block) * (count(block + 1) - count(block))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = (1, 2, 3), seed: int = 1) -> DataFrame:
    """One row for each row of ``docs``: key, ``source``, ``size`` in words, ``source_size``,
    ``target`` of its source and ``taken``, the words the mix takes of it.

    Sources in code-point order (null last) weigh ``weights`` in turn.  The mix
    is as large as all documents together.  Repeated passes count, up to 3
    times a document's size.  The result depends only on the rows and ``seed``.
    """
    sizes = cut_lineage(
        docs.select(F.col(key).alias("__key"), F.col(source).cast("string").alias("source"), word_count(text).alias("size")), "sizes"
    )
    turn = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("__rows"))
    sources = targets(sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))))
    sources = sources.withColumn("__share", F.col("target") / BLOCK)
    sources = cut_lineage(
        apportion(sources, "__share", [], ["source"], "quota").select(
            F.col("source").alias("__source"), "source_size", "target", "quota", F.ceil(F.col("__rows") / SHARD_ROWS).alias("__shards")
        ),
        "sources",
    )
    order = F.xxhash64(F.lit(seed), F.col("__key"))
    rows = sizes.join(sources, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    rows = rows.withColumn("shard", F.pmod(order, F.col("__shards")))
    shards = rows.groupBy("source", "shard", "quota", "source_size").agg(F.sum("size").alias("shard_size"))
    part = F.when(F.col("source_size") > 0, F.col("quota") * F.col("shard_size") / F.col("source_size")).otherwise(0.0)
    shards = apportion(shards.withColumn("__share", part), "__share", ["source"], ["shard"], "seats")
    passes = F.least(F.lit(LIMIT), F.floor(F.col("seats") * BLOCK / F.greatest("shard_size", F.lit(1))))
    rest = F.when(F.col("passes") < LIMIT, F.round((F.col("seats") * BLOCK - F.col("passes") * F.col("shard_size")) / BLOCK)).otherwise(0)
    shards = (
        shards.withColumns({"passes": passes, "blocks": F.greatest(F.lit(1), F.ceil(F.col("shard_size") / BLOCK))})
        .withColumn("extra", F.least(rest.cast("long"), F.col("blocks")))
        .select(
            F.col("source").alias("__source"),
            F.col("shard").alias("__shard"),
            "passes",
            "blocks",
            "extra",
            F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.col("blocks")).alias("start"),
        )
    )
    place = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), F.col("__key")), "__key", "size")
    laid = rows.withColumn("__end", F.sum("size").over(place.rowsBetween(Window.unboundedPreceding, 0)))
    laid = laid.join(cut_lineage(shards, "shards"), F.col("source").eqNullSafe(F.col("__source")) & (F.col("shard") == F.col("__shard")))
    taken = F.col("passes") * F.col("size") + _chosen(F.col("__end")) - _chosen(F.col("__end") - F.col("size"))
    return laid.select(F.col("__key").alias(key), "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def take(docs: DataFrame, key: str = "doc_id", seed: int = 1, **columns: str) -> DataFrame:
    """The mixed documents themselves: each whole text as often as the mix takes its words.

    A remainder of less than a whole text becomes one more copy with that
    probability, by a hash of the key.  Copies keep their key.
    """
    mix = mix_sources(docs, key, seed=seed, **columns).groupBy(F.col(key).alias("__mixed")).agg(F.max(F.struct("taken", "size")).alias("__mix"))
    part = F.pmod(F.xxhash64(F.lit(seed + 2), F.col(key)), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(F.col("__mix.taken") / F.greatest(F.col("__mix.size"), F.lit(1)) + part).cast("int")
    rows = docs.join(mix, F.col(key) == F.col("__mixed")).withColumn("__copies", copies).filter("__copies > 0")
    return rows.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 takes."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).drop("source")
