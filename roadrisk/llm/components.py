"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.sources.sinks import cut_lineage


def forest(batches):
    """Union-find over the links of one partition: every node but the roots, with its root."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    rows = [(x, r) for x in parent if (r := root(x)) != x]
    yield pa.RecordBatch.from_arrays(
        [pa.array([x for x, _ in rows], pa.int64()), pa.array([r for _, r in rows], pa.int64())], names=["node", "component"]
    )


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node but
    the smallest of each component.  ``links`` has two columns of bigint nodes.

    Each partition first reduces its links to a forest.  Then nodes hook their
    neighbours to the smallest one (large star, small star) until nothing moves.
    """
    a, b = links.columns
    edges = links.select(F.col(a).alias("node"), F.col(b).alias("component")).mapInArrow(forest, "node long, component long")
    edges = cut_lineage(edges.distinct(), "forest")
    before = None
    while True:
        # Large star: larger neighbours of a node move to its smallest neighbour.
        both = edges.union(edges.select("component", "node"))
        low = both.groupBy(F.col("node").alias("n")).agg(F.min("component").alias("m"))
        low = low.select("n", F.least("n", "m").alias("m"))
        edges = both.filter("component > node").join(low, F.col("node") == F.col("n")).select(F.col("component").alias("node"), F.col("m").alias("component"))
        # Small star: a node and its smaller neighbours move to the smallest of them.
        low = edges.groupBy(F.col("node").alias("n")).agg(F.min("component").alias("m"))
        moved = edges.join(low, F.col("node") == F.col("n"))
        edges = moved.select(F.explode(F.array("node", "component")).alias("node"), F.col("m").alias("component"))
        edges = cut_lineage(edges.filter("node <> component").distinct(), "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
