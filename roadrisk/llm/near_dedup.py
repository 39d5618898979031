"""Near-duplicates by SuperMinHash signatures, banding, verification and union-find.

A document is its set of distinct word shingles.  Equal sets are one node.
Nodes that agree in a band of their signatures share a bucket.  A bucket first
compares its members with one of them, the pivot, on the full sets: as many
comparisons as members.  The Jaccard distance is a metric, so distances to the
pivot show which members can still have links that join two components.  Only
those are compared with each other, in blocks of bounded size that return a
spanning forest, never their pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.batches import append_columns
from roadrisk.llm.components import components, forest
from roadrisk.llm.words import Words, mix
from roadrisk.sources.sinks import cut_lineage

VALUES = 180  # of a signature; more only for similarities under 0.08
MISSED = 1e-6  # largest probability that a pair at the wanted similarity shares no bucket


def banding(percent: int) -> tuple[int, int]:
    """Bands and values in each: the longest bands that find pairs of this similarity."""
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    if percent == 100:
        return 1, VALUES
    alike = percent / 100
    for rows in range(VALUES, 0, -1):
        if (1 - alike**rows) ** (VALUES // rows) < MISSED:
            return VALUES // rows, rows
    return math.ceil(math.log(MISSED) / math.log(1 - alike)), 1


def _slots(values: int) -> int:
    """The smallest prime above ``values``."""
    return next(n for n in range(values + 1, 2 * values + 2) if all(n % k for k in range(2, math.isqrt(n) + 1)))


def shingle_sets(column: pa.Array, words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts, and where each text's begin (with the total).

    A text with fewer words than ``length`` has its whole sequence as one shingle.
    """
    found, first, *_ = words(column)
    size = np.diff(first)
    counts = np.where(size >= length, size - length + 1, np.minimum(size, 1))
    starts = np.concatenate(([0], np.cumsum(counts)))
    at = np.repeat(first[:-1] - starts[:-1], counts) + np.arange(starts[-1])
    left = np.repeat(first[1:], counts) - at
    shingles = np.zeros(len(at), np.uint64)
    for k in range(length):
        more = left > k
        shingles[more] = mix(shingles[more] + found[at[more] + k] + np.uint64(k + 1))
    fresh = np.ones(len(shingles), bool)
    for a, b in zip(starts[:-1], starts[1:]):
        shingles[a:b].sort()
        fresh[a + 1 : b] = shingles[a + 1 : b] != shingles[a : b - 1]
    return shingles[fresh], np.concatenate(([0], np.cumsum(fresh)))[starts]


def signatures(shingles: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash: texts x ``slots`` values; ``slots`` is a prime.

    Every shingle visits the slots in a random order of its own; its j-th slot
    gets a random value in [j, j + 1).  Slots keep the smallest value, and a text
    is finished once no later visit can lower any of its slots.
    """
    size = np.diff(first)
    signs = np.full(len(size) * slots, np.iinfo(np.uint64).max, np.uint64)
    order = mix(shingles + np.uint64(0xA5A5A5A5))
    step = order % np.uint64(slots - 1) + np.uint64(1)
    slot = (order >> np.uint64(32)) % np.uint64(slots)
    text = np.repeat(np.arange(len(size)), size)
    for j in range(slots):
        if not len(shingles):
            break
        value = (mix(shingles + np.uint64(j + 1)) >> np.uint64(32)) | np.uint64(j << 32)
        np.minimum.at(signs, text * slots + slot.astype(np.int64), value)
        slot = (slot + step) % np.uint64(slots)
        busy = (signs.reshape(-1, slots).max(axis=1) >= np.uint64((j + 1) << 32))[text]
        if not busy.all():
            shingles, slot, step, text = shingles[busy], slot[busy], step[busy], text[busy]
    return signs.reshape(-1, slots)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))


def sketch(docs: DataFrame, key: str, text: str, length: int, percent: int) -> DataFrame:
    """Key, ``n_shingles``, a fingerprint of the set and the buckets of its bands."""

    bands, rows = banding(percent)
    slots = _slots(bands * rows)

    def make():
        words = Words()

        def work(column: pa.Array) -> list[pa.Array]:
            shingles, first = shingle_sets(column, words, length)
            size = np.diff(first)
            values = signatures(shingles, first, slots)[:, : bands * rows].reshape(-1, bands, rows)
            buckets = np.zeros((len(size), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
            for k in range(rows):
                buckets = mix(buckets + values[:, :, k])
            full = size > 0
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(k))))) for k in (1, 2)]
            prints = [pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums]
            return [pa.array(size.astype(np.int64)), *prints, _lists(buckets[full].reshape(-1), np.concatenate(([0], np.cumsum(full * bands))))]

        return work

    return append_columns(docs, text, "n_shingles long, set_a long, set_b long, buckets array<long>", make, [key])


def _full_sets(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    def make():
        words = Words()
        return lambda column: [_lists(*shingle_sets(column, words, length))]

    return append_columns(docs, text, "shingles array<long>", make, [key])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """Key, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked when their shingle sets have a Jaccard similarity
    of ``percent`` or more; ``component_id`` is the smallest key reachable over
    links, and ``kept`` marks the row with that key.  Texts without words are
    linked with nothing.  Keys are integers; rows that repeat a key and text
    get the same answer.
    """
    signed = cut_lineage(sketch(docs, key, text, length, percent), "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    nodes = cut_lineage(
        signed.filter("n_shingles > 0").groupBy(*same).agg(F.min(key).alias("node"), F.min_by("buckets", key).alias("buckets")), "nodes"
    )
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    members = cut_lineage(members.join(shared, "bucket"), "members")
    wanted = members.select(F.col("node").alias(key)).distinct()
    sets = cut_lineage(_full_sets(docs.join(wanted, key, "left_semi"), key, text, length).dropDuplicates([key]), "sets")
    linked = _link(members, sets.withColumnRenamed(key, "node"), percent)

    groups = nodes.join(linked, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    rows = signed.select(key, *same).join(cut_lineage(groups, "groups"), same, "left")
    component = F.coalesce("component_id", F.col(key))
    return rows.select(key, "n_shingles", component.alias("component_id"), (component == F.col(key)).alias("kept"))


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the sizes of the intersection and union of their sets."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("x", "y")))
    return both.select("a", "b", "common", (F.size("x") + F.size("y") - F.col("common")).alias("together"))


def _link(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components over all links between members of a bucket."""
    reach = 1 - percent / 100
    pivots = members.groupBy("bucket").agg(F.min_by("node", F.xxhash64("node", "bucket")).alias("pivot"))
    rows = cut_lineage(members.join(pivots, "bucket").filter("node <> pivot"), "pivots")
    rows = rows.withColumns({"a": F.least("node", "pivot"), "b": F.greatest("node", "pivot")})
    compared = cut_lineage(_compare(rows.select("a", "b").distinct(), sets), "compared")
    linked = components(compared.filter(F.col("common") * 100 >= percent * F.col("together")).select("a", "b"))

    away = compared.select("a", "b", (1 - F.col("common") / F.col("together")).alias("away"))
    rows = rows.join(away, ["a", "b"]).join(linked, "node", "left")
    rows = rows.select("bucket", "node", "away", F.coalesce("component", "node").alias("component"))
    # A near member is only linked to others within reach of it, so without an
    # outer member that close it has nothing left to find.
    state = rows.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.when(F.col("away") > reach, F.col("away"))).alias("outer")
    )
    near = F.col("away") + 1e-9 >= F.coalesce("outer", F.lit(2.0)) - reach
    left = rows.join(state.filter("low < high"), "bucket").filter(near).select("bucket", "node", "component")
    # Written first, so that no task runs two Python workers at once.
    more = cut_lineage(_compare_blocks(left, sets, percent), "more")
    return components(linked.union(more))


BLOCK_ROWS, BLOCK_SHINGLES = 2000, 500_000


def _compare_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of all members of each bucket."""
    rows = cut_lineage(members.join(sets, "node"), "left")
    sizes = rows.groupBy("bucket").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum(F.size("shingles")) / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    rows = rows.join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Every pair of blocks meets once.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(table: pa.Table) -> pa.Table:
        node, component, own, low = (table[c].to_numpy() for c in ("node", "component", "own", "low"))
        shingles = table["shingles"].combine_chunks()
        size = np.diff(shingles.offsets.to_numpy())
        _, column, counts = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
        place = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[column]
        row = np.repeat(np.arange(len(size)), size)[place >= 0]
        place = place[place >= 0]
        left, right = np.flatnonzero(own == low), np.flatnonzero(own != low)
        right = right if len(right) else left
        common = np.zeros((len(left), len(right)), np.float32)
        order = np.argsort(place, kind="stable")
        row, place = row[order], place[order]
        for start in range(0, int(place[-1]) + 1 if len(place) else 0, 2048):
            a, b = np.searchsorted(place, (start, start + 2048))
            has = np.zeros((len(size), 2048), np.float32)
            has[row[a:b], place[a:b] - start] = 1
            common += has[left] @ has[right].T
        common *= 100 + percent
        x, y = np.nonzero(common >= percent * (size[left][:, None] + size[right][None, :]))
        ends = component[left][x], component[right][y]
        apart = ends[0] != ends[1]
        ends = ends[0][apart], ends[1][apart]
        return pa.Table.from_batches(list(forest([pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["a", "b"])])))

    return rows.groupBy("bucket", "low", "high").applyInArrow(compare, "node long, component long")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of near-duplicates by 2-word shingles, and whether it stays."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, length=2)
