"""Connected components of an undirected graph given as a table of links.

``spanning_links`` thins the links found inside one task to a spanning forest,
so dense groups leave a task as one link per node. ``components`` joins those
forests across the cluster by alternating star contractions: every node hangs
its larger neighbours under its smallest one until each component is a star.
The number of steps grows with the logarithm of the longest path. Each step
only aggregates minima and joins them back, so a node with millions of links
is never gathered in one group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A forest with the same components as the links a-b: each node with the smallest of its component."""
    nodes, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = codes[: len(a)], codes[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for at in (root[x], root[y], x, y):
            np.minimum.at(new, at, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) of every node with a link.

    ``links`` has two columns of one type, in any direction; repeats, self-links
    and links with a null are harmless. Without links the result is empty.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    edges = edges.checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionByName(lowest.withColumnRenamed("m", "v")).distinct().checkpoint()
