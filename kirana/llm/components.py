"""Connected components of a graph given as a table of links.

Alternating star contraction: every round points each node's larger neighbours
at its smallest one, then each node's smaller neighbours at the smallest of
them.  Links turn into stars around the smallest node of each component in a
number of rounds that grows with the logarithm of the longest chain.  Each
round is stored in the shared folder, and no link leaves the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.storage import stored


def local_roots(n: int, left: np.ndarray, right: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """Smallest index linked to each of ``n`` items, within one task; ``roots`` carries on earlier links."""
    roots = np.arange(n) if roots is None else roots
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` of whole numbers -> ``(node, root)`` for every linked node, root = its smallest node."""
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(links.select("b", "a"))
        # Stored, the minima leave Spark free to split a node with very many links over several tasks.
        smallest = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "smallest")
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b <> m").select("b", "m").unionAll(lowest)
        links = stored(small.toDF("a", "b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        links.select("b", "b").distinct())
