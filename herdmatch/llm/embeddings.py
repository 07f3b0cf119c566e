"""Near-duplicate vectors by cosine, compared tile by tile along their principal axes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdmatch.llm.components import chains, components, local_components
from herdmatch.sources.scratch import stored

# Vectors in a tile, rows of it multiplied at once, and vectors that the axes are fitted to.
TILE, ROWS, SAMPLE = 4096, 512, 10_000


def _unit(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of unit vectors in ``a`` and ``b`` whose cosine is at least ``least``.

    Products add up over a growing number of leading axes. What the other axes can still add is at most the
    product of the two remainders' norms; a pair is dropped as soon as that cannot reach ``least``.
    """
    slack = 1e-9  # rounding; survivors are multiplied again in full
    u, v = a @ axes, b @ axes
    steps = [0, *(d for d in (8, 16, 32) if d < u.shape[1]), u.shape[1]]
    rest = [(np.sqrt(np.maximum(0, 1 - (x[:, :steps[1]] ** 2).sum(1)))) for x in (u, v)]
    one, two = np.nonzero(u[:, :steps[1]] @ v[:, :steps[1]].T + np.outer(*rest) >= least - slack)
    if 4 * len(one) > len(a) * len(b):  # most survive: one full product is cheaper
        one, two = np.nonzero(a @ b.T >= least - slack)
    else:
        dot = np.einsum("ij,ij->i", u[one, :steps[1]], v[two, :steps[1]])
        for low, high in zip(steps[1:], steps[2:]):
            dot += np.einsum("ij,ij->i", u[one, low:high], v[two, low:high])
            left = [np.sqrt(np.maximum(0, 1 - (x[:, :high] ** 2).sum(1))) for x in (u, v)]
            live = dot + left[0][one] * left[1][two] >= least - slack
            one, two, dot = one[live], two[live], dot[live]
    exact = np.concatenate([np.einsum("ij,ij->i", a[one[i: i + 100_000]], b[two[i: i + 100_000]])
                            for i in range(0, len(one), 100_000)] or [np.empty(0)]) >= least
    return one[exact], two[exact]


def linked_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                   least: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row: cosine at least ``least`` links two vectors.

    ``n_links`` counts the other vectors linked directly; ``component_id`` is the smallest id reachable.
    Equal vectors are compared once. Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing; shorter vectors count as followed by zeros. Rows without an id link, but name nothing.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))
    sound = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    classes = stored(rows.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("n"))
                     .where("node IS NOT NULL"))
    size, count = classes.agg(F.coalesce(F.max(F.size("embedding")), F.lit(1)), F.count("*")).first()
    tiles = -(-count // TILE) or 1
    sample = classes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    axes = np.eye(size)
    if len(sample):
        unit = _unit(sample, size)
        axes = np.linalg.eigh(unit.T @ unit)[1][:, ::-1]  # widest spread first

    def compare(key: tuple, both: pd.DataFrame) -> pd.DataFrame:
        left, right = (both[both["tile"] == t] for t in key)
        a, b = _unit(left["embedding"], size), _unit(right["embedding"], size)
        same = key[0] == key[1]
        nodes = left["node"].to_numpy() if same else np.r_[left["node"], right["node"]]
        shift = 0 if same else len(a)
        links, labels = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        n_left, n_right = left["n"].to_numpy(), right["n"].to_numpy()
        for at in range(0, len(a), ROWS):
            one, two = close_pairs(a[at: at + ROWS], b, axes, least)
            one = one + at
            if same:
                one, two = one[one < two], two[one < two]
            np.add.at(links, one, n_right[two])
            np.add.at(links, two + shift, n_left[one])
            labels = local_components(labels, one, two + shift)
        joined = chains(labels, nodes)
        some = links > 0
        return pd.DataFrame({"node": np.r_[nodes[some], joined[0]], "links": np.r_[links[some], 0 * joined[0]],
                             "other": np.r_[nodes[some], joined[1]]})

    # Every pair of tiles is one bounded group; a tile takes part in as many as there are tiles.
    tile = F.pmod(F.xxhash64("node"), F.lit(tiles)).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("partner")
    found = stored(classes.withColumn("tile", tile).select("*", partner)
                   .groupBy(F.least("tile", "partner").alias("a"), F.greatest("tile", "partner").alias("b"))
                   .applyInPandas(compare, "node long, links long, other long"))
    named = components(found.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = stored(classes.join(counted, "node", "left").join(named, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(groups, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
