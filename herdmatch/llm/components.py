"""Connected components: locally with numpy, across the cluster by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdmatch.sources.scratch import stored


def local_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges the components of linked positions ``a`` and ``b``; ``labels`` holds each position's root."""
    while True:
        one, two = labels[a], labels[b]
        apart = one != two
        if not apart.any():
            return labels
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(labels, np.maximum(one, two), np.minimum(one, two))
        while not np.array_equal(labels, up := labels[labels]):
            labels = up


def chains(labels: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold each local component together, at most two for each node.

    Nodes are chained in scrambled order, so that contraction finds short paths.
    """
    order = np.lexsort((nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), labels))
    joined = labels[order[1:]] == labels[order[:-1]]
    return nodes[order[:-1][joined]], nodes[order[1:][joined]]


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round moves every node to the smallest neighbour of its smallest neighbour and renames the links
    accordingly, which keeps connected nodes connected; links inside one node vanish until none is left.
    """
    links = stored(links.where("a <> b").distinct())
    named = None
    while not links.isEmpty():
        ends = links.select("a", "b").union(links.select("b", "a"))
        up = stored(ends.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("up")))
        move = stored(up.join(up.toDF("via", "top"), F.col("up") == F.col("via")).select("a", "top"))
        if named is None:
            named = move.toDF("node", "component")
        else:
            named = stored(named.join(move, named["component"] == move["a"], "left")
                           .select("node", F.coalesce("top", "component").alias("component")))
        links = stored(links.join(move.toDF("a", "first"), "a").join(move.toDF("b", "second"), "b")
                       .where("first <> second")
                       .select(F.least("first", "second").alias("a"), F.greatest("first", "second").alias("b"))
                       .distinct())
    return named if named is not None else links.toDF("node", "component")
