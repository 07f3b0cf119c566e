"""SMOTE oversampling (Chawla et al. 2002) of training vectors as a grouped Spark job.

Every smaller label grows to the size of the largest with synthetic rows
``x + u (y - x)``: ``x`` a training row of the label, ``y`` one of its five
nearest same-label rows, ``u`` uniform in [0, 1).

Exact neighbour search is quadratic in a label's size, so each label is
dealt into blocks of at most ``block_size`` rows (by an md5 rank, sizes differ
by at most one) and neighbours are searched within the block. With one block
per label this is exact SMOTE; with more it is the documented approximation.
A block that must make very many rows, as those of a rare label do, makes them
in chunks, each from its own copy of the block. A group of ``applyInArrow``
is one chunk, so it reads at most ``block_size`` rows and makes at most
``chunk_size``, and every label is spread over many tasks. Draws come from a
generator seeded by ``(seed, label, block, chunk)`` over rows sorted by key, so
results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdmatch.operators.sampling import exact_hash_rank, seeded_hash

OUTPUT_SCHEMA = ("source string, region_id bigint, breed_id bigint, suitability_label int, "
                 "features array<double>")


def nearest_in_block(x: np.ndarray, k: int, rows: np.ndarray | None = None) -> np.ndarray:
    """Indices (n, k) of the k nearest other rows of each row of ``x``, or of those in ``rows``; ties by lower index.

    Squared distances are compared with nine decimals. Only those up to a bound of the k-th smallest are sorted.
    """
    rows = np.arange(len(x)) if rows is None else rows
    sq = (x * x).sum(axis=1)
    out = np.empty((len(rows), k), dtype=np.int64)
    step = max(1, 4_000_000 // max(len(x), 1))
    width = len(x) // 64
    for start in range(0, len(rows), step):
        part = rows[start:start + step]
        d = sq[part, None] + sq[None, :] - 2.0 * x[part] @ x.T
        d[np.arange(len(part)), part] = np.inf
        # The k-th smallest of the least distances of more than k groups is never below the k-th smallest of all.
        least = d[:, :64 * width].reshape(-1, 64, width).min(axis=1) if width > k else d
        # Distances that round to the k-th smallest may lie a little above it.
        limit = np.maximum(np.partition(least, k - 1, axis=1)[:, k - 1], 0.0) + 2e-9
        row, column = np.nonzero(d <= limit[:, None])
        order = np.lexsort((column, np.round(np.maximum(d[row, column], 0.0), 9), row))
        first = np.searchsorted(row, np.arange(len(part)))
        out[start:start + step] = column[order][first[:, None] + np.arange(k)]
    return out


def _synthesise(seed: int, neighbours: int, chunk_size: int):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        label, block, chunk = (k.as_py() for k in key)
        need = min(chunk_size, rows["_need"][0].as_py() - chunk * chunk_size)
        order = np.lexsort((rows["breed_id"].to_numpy(), rows["region_id"].to_numpy()))
        x = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(order), -1)[order]
        k = min(neighbours, len(x) - 1)
        if k < 1:
            raise ValueError(f"label {label} has a single training row; SMOTE needs two")
        rng = np.random.default_rng([seed, label, block, chunk])
        base = rng.integers(0, len(x), need)
        used, place = np.unique(base, return_inverse=True)
        pick = nearest_in_block(x, k, used)[place, rng.integers(0, k, need)]
        u = rng.random(need)[:, None]
        new = x[base] + u * (x[pick] - x[base])
        ends = pa.array(np.arange(need + 1, dtype=np.int32) * x.shape[1])
        return pa.table({"source": pa.repeat("synthetic", need), "region_id": pa.nulls(need, pa.int64()),
                         "breed_id": pa.nulls(need, pa.int64()), "suitability_label": pa.repeat(pa.scalar(label, pa.int32()), need),
                         "features": pa.ListArray.from_arrays(ends, pa.array(new.ravel()))})
    return run


def smote_balance(train: DataFrame, enabled: bool = True, block_size: int = 4096,
                  neighbours: int = 5, seed: int = 42, chunk_size: int = 20_000,
                  encode: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Training rows (``source`` 'original') plus synthetic rows balancing the labels.

    ``train`` has region_id, breed_id, suitability_label and features. It may leave out the features if
    ``encode`` adds them: rows are then counted, ranked and dealt into blocks without their long vectors. With
    ``enabled`` false the training rows are returned unchanged.
    """
    originals = encode(train).select(F.lit("original").alias("source"), "region_id", "breed_id",
                                     "suitability_label", "features")
    if not enabled:
        return originals
    counts = {r[0]: r[1] for r in train.groupBy("suitability_label").count().collect()}
    if not counts:
        return originals
    need = {label: max(counts.values()) - n for label, n in counts.items()}
    if any(need[label] and n < 2 for label, n in counts.items()):
        raise ValueError("a label has a single training row; SMOTE needs two")

    def per_label(values: dict[int, int]) -> Column:
        pairs = [F.lit(x) for label, value in values.items() for x in (label, value)]
        return F.element_at(F.create_map(*pairs), F.col("suitability_label"))

    growing = train.where(F.col("suitability_label").isin([label for label, n in need.items() if n]))
    keyed = exact_hash_rank(growing.withColumn("_h", seeded_hash(seed, "region_id", "breed_id")),
                            "suitability_label", "_h", ["region_id", "breed_id"], "_rank").drop("_h")
    # A label's blocks share its missing rows evenly; the first blocks make one more where that does not go up.
    shared = (keyed.withColumns({"_blocks": per_label({label: -(-n // block_size) for label, n in counts.items()}),
                                 "_missing": per_label(need)})
              .withColumn("_block", (F.col("_rank") % F.col("_blocks")).cast("int")))
    extra = (F.col("_block") < F.col("_missing") % F.col("_blocks")).cast("long")
    blocks = encode(shared.withColumn("_need", F.expr("_missing div _blocks") + extra).where("_need > 0")
                    .drop("_rank", "_blocks", "_missing")) \
        .select("suitability_label", "_block", "_need", "region_id", "breed_id", "features")
    chunks = blocks.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.expr(f"int((_need - 1) div {chunk_size})"))))
    # A few rows make many, so the chunks are dealt out by number rather than by size.
    tasks = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    synthetic = chunks.repartition(tasks, "suitability_label", "_block", "_chunk").groupBy("suitability_label", "_block", "_chunk").applyInArrow(
        _synthesise(seed, neighbours, chunk_size), OUTPUT_SCHEMA)
    return originals.unionByName(synthetic)
