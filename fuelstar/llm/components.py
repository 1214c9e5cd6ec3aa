"""Connected components: inside one task with NumPy, and over a whole edge table with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstar.llm.shared import keep


def join_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of every pair (left, right); ``roots`` holds each item's smallest member so far."""
    while len(left):
        a, b = roots[left], roots[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        roots[np.maximum(a, b)] = np.minimum(a, b)
        while True:
            further = roots[roots]
            if np.array_equal(further, roots):
                break
            roots = further
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of an edge table (a long, b long) with the smallest node they reach.

    Returns (node, root) for every node with a link to another one. Each round
    points all neighbours of a node at the smallest of them, first the larger
    neighbours, then the smaller ones, until only stars are left; the number of
    rounds grows with the logarithm of the longest chain. A round only takes
    minima per node, so a node with very many links is summed up before it is
    shuffled, and each round starts from a written table.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = keep(edges.where("high <> low").distinct(), "links")
    before = None
    while True:
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
        if now == before or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                edges.select("low", "low").distinct()
            )
        before = now
        edges = keep(_point_low(_point_high(edges)), "links")


def _point_high(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()


def _point_low(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", "least")).distinct()
