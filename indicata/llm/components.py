"""Connected components over edge tables, and over small index arrays inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.settings import checkpoint


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``size`` nodes over the pairs (left, right)."""
    root = np.arange(size)
    while True:
        a, b = root[left], root[right]
        low, high = np.minimum(a, b), np.maximum(a, b)
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(up := root[root], root):
            root = up


def _contract(batches):
    """Replace the edges of one task by one edge per node to its smallest local node."""
    import pandas as pd

    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    nodes, codes = np.unique(edges[["src", "dst"]].to_numpy().ravel(), return_inverse=True)
    codes = codes.reshape(-1, 2)
    root = local_roots(len(nodes), codes[:, 0], codes[:, 1])
    moved = root != np.arange(len(nodes))
    yield pd.DataFrame({"src": nodes[moved], "dst": nodes[root[moved]]})


#: Links of one node that a single task may read.
LINKS_A_TASK = 1_000_000


def _with_lowest(edges: DataFrame, parts: int) -> DataFrame:
    """Every edge with the smallest neighbour of its source, ``low``.

    With several ``parts``, the links of a node are dealt over as many tasks by
    their other end. Each of these finds its own smallest neighbour, and gets the
    smallest of all back.
    """
    if parts == 1:
        return edges.join(edges.groupBy("src").agg(F.min("dst").alias("low")), "src")
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("dst"), F.lit(parts)))
    own = dealt.groupBy("src", "part").agg(F.min("dst").alias("own"))
    lowest = own.join(own.groupBy("src").agg(F.min("own").alias("low")), "src").drop("own")
    return dealt.join(lowest, ["src", "part"]).drop("part")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst: long); component is the smallest reachable node.

    Alternates two star contractions until the edge table stops changing: every
    node hands its larger neighbours, then its smaller ones, to its smallest
    neighbour. A node with very many neighbours has its links dealt over tasks, and the number of steps grows
    with the logarithm of the longest chain. Nulls and self-links are ignored;
    an empty edge table gives an empty result.
    """
    stars = (edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .mapInPandas(_contract, "src long, dst long"))
    stars, before = checkpoint(stars), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                stars.select("dst", "dst").distinct())
        before, parts = state, -(-2 * state[0] // LINKS_A_TASK)
        both = stars.union(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = _with_lowest(both, parts).where("dst > src").select(F.col("dst").alias("src"), F.least("src", "low").alias("dst"))
        large = large.where("src != dst").distinct()
        small = _with_lowest(large, parts).where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        stars = checkpoint(small.union(large.groupBy("src").agg(F.min("dst").alias("dst"))).distinct())
