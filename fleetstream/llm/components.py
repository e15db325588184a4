"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.common import stored

#: So many edges or fewer are followed to their ends in one task (a few MB).
LAST_EDGES = 200_000


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and into (the smallest node that edges lead to), over all edges that are left."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while root.setdefault(node, node) != node:
            root[node] = node = root[root[node]]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(list(root), pa.int64()), pa.array([find(n) for n in list(root)], pa.int64())],
                                     names=["node", "into"])


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node), for every node of the (a, b) edges.

    Each round merges every node into the neighbour, or itself, that comes first
    in an order drawn anew, and goes on with the edges between what is left.  At
    least a constant share of nodes goes in each round, also along chains.  The last
    ``LAST_EDGES`` edges are followed in one task.  Rounds are written to shared
    storage; nothing but the number of edges comes to the driver.
    """
    left = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "graph-edges")
    merges = []
    while left.count() > LAST_EDGES:
        drawn = lambda node: F.struct(F.xxhash64(F.lit(len(merges)), node).alias("draw"), F.col(node).alias("node"))
        into = left.groupBy("a").agg(F.min(drawn("b")).alias("near")).select(
            F.col("a").alias("node"), F.least("near", drawn("a"))["node"].alias("into"))
        merges.append(stored(into, "graph-merges"))
        for end in ("a", "b"):
            left = left.join(merges[-1], left[end] == F.col("node")).drop(end, "node").withColumnRenamed("into", end)
        left = stored(left.where("a <> b").distinct(), "graph-edges")

    # Follow the merges, the last ones first.
    found = stored(left.select("a", "b").coalesce(1).mapInArrow(_follow, "node long, into long"), "graph-labels")
    for into in reversed(merges):
        later = found.select(F.col("node").alias("into"), F.col("into").alias("last"))
        found = stored(into.join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into")), "graph-labels")
    least = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(least, "into").select("node", "component")
