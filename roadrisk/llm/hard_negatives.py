"""Hard negatives by a vertical scan of embeddings.

Vectors stand in blocks of columns, one for each dimension.  An anchor reads the
columns in the order of its own largest entries.  After each few columns, the
smallest and largest entries of those still unread bound what a vector can yet
gain or lose, and candidates that cannot reach the wanted scores leave the
bitmap.  The scores of those that stay are exact in the end.

Two scans answer the query: one finds each anchor's nearest vectors of its own
label, whose scores set the windows in which the other looks for vectors of
different labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.llm.vectors import matrix
from roadrisk.sources.sinks import cut_lineage

STEP = 8  # columns read between two looks at the bitmap
ANCHORS = 20_000  # sent to the tasks at once
NOTHING = -math.inf


@dataclass
class Anchors:
    """A bounded set of anchors; ``windows`` has (least, most) scores for each wanted list of each anchor."""

    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    windows: list[list[tuple[float, float]]]


class Block:
    """Some vectors, by column."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.keys, self.labels = keys, labels
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the candidates whose inner product with ``anchor`` lies in [least, most]."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        # What the columns from each place on can add at most and at least.
        gain, loss = (np.append(np.cumsum(x[::-1])[::-1], 0.0) for x in (ends.max(0), ends.min(0)))
        found, score = np.flatnonzero(candidates), 0.0
        whole = len(found) == len(candidates)
        for at in range(0, len(order), STEP):
            read = order[at : at + STEP]
            part = self.columns[read] if whole else self.columns[read[:, None], found]
            score = score + anchor[read] @ part
            left = min(at + STEP, len(order))
            stay = (score + gain[left] >= least) & (score + loss[left] <= most)
            if not stay.all():
                found, score, whole = found[stay], score[stay], False
            if not len(found):
                break
        return found, np.broadcast_to(score, len(found))


class Best:
    """The ``size`` highest scores seen, ties by the smaller key."""

    def __init__(self, size: int):
        self.size, self.keys, self.scores = size, np.zeros(0, np.int64), np.zeros(0)

    @property
    def least(self) -> float:
        """A lower score than this can't enter any more."""
        return self.scores[-1] if len(self.scores) == self.size else NOTHING

    def add(self, keys: np.ndarray, scores: np.ndarray) -> None:
        if len(keys):
            keys, scores = np.concatenate([self.keys, keys]), np.concatenate([self.scores, scores])
            first = np.lexsort((keys, -scores))[: self.size]
            self.keys, self.scores = keys[first], scores[first]


def _search(rows: DataFrame, anchors: Anchors, same: bool, size: int) -> DataFrame:
    """For each anchor and window, the best ``size`` rows of the anchor's label
    (``same``) or of others: ``anchor``, ``window``, ``other``, ``score`` and ``place``.

    Each task reads its vectors once and passes on its own best.
    """
    sent = rows.sparkSession.sparkContext.broadcast((anchors.keys, anchors.labels, anchors.vectors, anchors.windows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, labels, vectors, ranges = sent.value
        best = [[Best(size) for _ in windows] for windows in ranges]
        for batch in batches:
            if not batch.num_rows:
                continue
            block = Block(batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2), np.float64))
            for key, label, vector, windows, lists in zip(keys, labels, vectors, ranges, best):
                if not windows:
                    continue
                candidates = (block.labels == label) & (block.keys != key) if same else block.labels != label
                least = min(max(low, top.least) for (low, _), top in zip(windows, lists))
                found, scores = block.scan(vector, candidates, least, max(high for _, high in windows))
                for (low, high), top in zip(windows, lists):
                    inside = (scores >= max(low, top.least)) & (scores <= high)
                    top.add(block.keys[found[inside]], scores[inside])
        tops = [(k, w, top) for k, lists in zip(keys, best) for w, top in enumerate(lists)]
        if tops:
            sizes = [len(top.keys) for _, _, top in tops]
            columns = [np.repeat([k for k, _, _ in tops], sizes), np.repeat([w for _, w, _ in tops], sizes)]
            columns += [np.concatenate([top.keys for _, _, top in tops]), np.concatenate([top.scores for _, _, top in tops])]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["anchor", "window", "other", "score"])

    found = rows.mapInArrow(run, "anchor long, window long, other long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "other"))
    return found.withColumn("place", place).filter(F.col("place") <= size)


def mine(
    vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "vector", label: str = "label",
    positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
) -> DataFrame:
    """The hard negatives of each positive of the rows for which ``anchor`` holds.

    ``vector`` holds whole numbers; scores are inner products, exact up to 2^53.
    An anchor's positives are the ``positives`` highest-scoring other rows of its
    label.  A negative has another label and a score between ``low`` and ``high``
    percent of the positive's; the best ``negatives`` are returned, ranked from 1.
    Ties go to the smaller key.  Fewer rows come back where there are fewer, and
    none for a positive with a negative score.

    Keys are unique longs.  Anchors travel to the tasks ``ANCHORS`` at a time,
    each time with one scan for positives and one for negatives.
    """
    spark = vectors.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), anchor.alias("anchor"))
    rows = cut_lineage(rows.repartition(width), "columns")
    wanted = rows.filter("anchor")
    groups = -(-wanted.count() // ANCHORS)
    found = None
    for group in range(max(groups, 1)):
        part = wanted.filter(F.pmod(F.xxhash64("key"), F.lit(max(groups, 1))) == group).select("key", "label", "vector").toArrow()
        part = part.combine_chunks().to_batches()
        if part:
            k, lab, v = part[0].columns
            anchors = Anchors(k.to_numpy(), lab.to_numpy(), matrix(v, np.float64), [[(NOTHING, math.inf)]] * len(k))
        else:
            anchors = Anchors(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0)), [])
        near = cut_lineage(_search(rows.drop("anchor"), anchors, True, positives), "positives")
        by_key: dict[int, list[tuple[int, int]]] = {}
        for r in near.collect():  # a few for each anchor sent
            by_key.setdefault(r.anchor, []).append((r.place, r.score))
        # Scores are whole numbers, so the ends of a window are, too.
        bounds = lambda score: (-(-low * score // 100), high * score // 100)
        anchors.windows = [[bounds(score) for _, score in sorted(by_key.get(int(k), []))] for k in anchors.keys]
        hard = _search(rows.drop("anchor"), anchors, False, negatives)
        near = near.select("anchor", (F.col("place") - 1).cast("long").alias("window"), F.col("other").alias("positive"), F.col("score").alias("positive_score"))
        hard = hard.withColumnsRenamed({"other": "negative", "score": "negative_score", "place": "rank"}).join(near, ["anchor", "window"])
        hard = cut_lineage(hard.select("anchor", "positive", "rank", "negative", "positive_score", "negative_score"), "negatives")
        found = hard if found is None else found.unionByName(hard)
    return found
