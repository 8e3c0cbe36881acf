"""Connected components of a graph given as an edge table.

Each task first contracts its own edges to a spanning forest, then alternating
large-star and small-star steps (Kiveris et al., 2014) point every node at the
smallest node of its component.  Edges meet at their smallest node, so those of a
very large component rely on adaptive splitting of skewed joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.stages import stored


class Forest:
    """Union-find over 0..n-1 in which the smaller root wins."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(self, x: int, y: int) -> bool:
        """Join two trees; False when they were one already."""
        x, y = self.find(x), self.find(y)
        if x == y:
            return False
        self.parent[max(x, y)] = min(x, y)
        return True


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
        nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        forest = Forest(len(nodes))
        for x, y in zip(at[:len(a)].tolist(), at[len(a):].tolist()):
            forest.union(x, y)
        roots = nodes[[forest.find(i) for i in range(len(nodes))]]
        inner = roots != nodes
        yield pd.DataFrame({"a": nodes[inner], "b": roots[inner]})


def components(edges: DataFrame) -> DataFrame:
    """Map nodes to components: (``node``, ``component``), the component being its smallest node.

    ``edges`` has two BIGINT columns, ``a`` and ``b``.  Loops, repeated edges
    and either direction are fine; edges with a NULL end are ignored.  Nodes
    that no edge joins to another are absent.
    """
    e = (edges.select("a", "b").where("a <> b")
         .mapInPandas(_contract, "a bigint, b bigint"))
    e = stored(e, "edges")
    mark = None
    while True:
        both = e.union(e.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a"), F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        pairs = large.join(low, "a")
        small = (pairs.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(low.select("a", F.col("m").alias("b"))).distinct())
        e = stored(small, "edges")
        now = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return e.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
