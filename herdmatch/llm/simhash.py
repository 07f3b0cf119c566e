"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdmatch.llm.components import chains, components, local_components
from herdmatch.sources.scratch import stored

SEED = 42
# Fingerprints compared in one go, and node pairs walked together; both bound memory, not results.
BLOCK, FRONT = 100_000, 1 << 18


def fingerprint(body: bytes | None, shingle: int) -> int:
    """Majority vote over the bits of the XXH64 of each ``shingle``-word window, as a signed 64-bit number."""
    words = (body or b"").lower().split()  # bytes.lower() changes A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    begins = np.cumsum([0] + [len(w) + 1 for w in words])
    size = min(shingle, len(words))
    spans = zip(begins[: len(words) - size + 1].tolist(), (begins[size:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at: at + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def _masks(bits: int) -> list[int]:
    """Bit masks of which any two fingerprints at most ``bits`` bits apart agree on at least one.

    ``bits`` errors leave one of ``bits + 1`` blocks untouched, and one block of the remaining bits as well.
    """
    def blocks(places: list[int]) -> list[list[int]]:
        edges = [round(i * len(places) / (bits + 1)) for i in range(bits + 2)]
        return [places[a:b] for a, b in pairwise(edges)]

    masks = []
    for block in blocks(list(range(64))):
        for second in blocks([p for p in range(64) if p not in block]):
            mask = sum(1 << p for p in block + second)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def trie_links(group: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    """Local component of each fingerprint, linking those of one group at most ``bits`` bits apart.

    The sorted fingerprints of a group are a binary trie whose nodes are ranges. Pairs of nodes descend
    together; a pair ends when its prefixes differ in more than ``bits`` bits, or when all of its
    fingerprints are known to hang together already.
    """
    labels = np.arange(len(prints))
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    low, high = edges[:-1], edges[1:]
    many = high - low > 1
    low, high = low[many], high[many]
    ones = [np.r_[0, np.cumsum((prints >> np.uint64(b)) & np.uint64(1), dtype=np.int64)] for b in range(64)]
    fronts = [(63, low, high, low, high, np.zeros(len(low), np.int64))]
    while fronts:
        bit, a, a_end, b, b_end, apart = fronts.pop()
        turns = np.r_[0, np.cumsum(labels[1:] != labels[:-1])]
        known = (turns[a_end - 1] == turns[a]) & (turns[b_end - 1] == turns[b]) & (labels[a] == labels[b])
        a, a_end, b, b_end, apart = (x[~known] for x in (a, a_end, b, b_end, apart))
        if bit < 0:
            labels = local_components(labels, a, b)
            continue
        if len(a) > FRONT:
            half = len(a) // 2
            fronts += [(bit, *(x[part] for x in (a, a_end, b, b_end, apart)))
                       for part in (slice(half), slice(half, None))]
            continue
        count = ones[bit]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        twin = a == b
        children = [(a, a_mid, b, b_mid, apart), (a_mid, a_end, b_mid, b_end, apart),
                    (a, a_mid, b_mid, b_end, apart + 1)]
        children.append(tuple(x[~twin] for x in (a_mid, a_end, b, b_mid, apart + 1)))
        a, a_end, b, b_end, apart = (np.concatenate(x) for x in zip(*children))
        live = (a < a_end) & (b < b_end) & (apart <= bits) & ((a != b) | (a_end - a > 1))
        fronts.append((bit - 1, *(x[live] for x in (a, a_end, b, b_end, apart))))
    return labels


def _links(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    def found(rows: list[np.ndarray]) -> pa.RecordBatch:
        mask, shared, prints, nodes = rows
        group = np.cumsum(np.r_[True, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])])
        labels = trie_links(group, prints.view(np.uint64), bits)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in chains(labels, nodes)], ["a", "b"])

    held: list[np.ndarray] | None = None
    for b in batches:
        rows = [c.to_numpy(zero_copy_only=False) for c in b.columns]
        held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
        if len(held[0]) < BLOCK:
            continue
        last = (held[0] == held[0][-1]) & (held[1] == held[1][-1])
        cut = int(np.argmax(last))
        if cut:
            yield found([c[:cut] for c in held])
            held = [c[cut:] for c in held]
    if held is not None and len(held[0]):
        yield found(held)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` of every row of ``docs``.

    Fingerprints that differ in at most ``bits`` bits are linked; ``component_id`` is the smallest id
    reachable by links. Null and empty texts have fingerprint 0 and are linked like any other. Rows without
    an id join their group but never name it; a group of such rows alone has a null ``component_id``.
    """
    @F.pandas_udf("long")
    def prints(bodies: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(b, shingle) for b in bodies], dtype="int64")

    marked = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                                prints(F.col(text).cast("binary")).alias("fingerprint")))
    # Copies meet before the search: one row for each different fingerprint, named by its smallest id.
    classes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m))
                                        .alias("shared")) for i, m in enumerate(_masks(bits))]))
    links = (classes.where("node IS NOT NULL").select(keys.alias("key"), "fingerprint", "node")
             .select("key.mask", "key.shared", "fingerprint", "node")
             .withColumn("order", F.col("fingerprint").bitwiseXOR(F.lit(-(1 << 63))))  # unsigned order
             .repartition("mask", "shared").sortWithinPartitions("mask", "shared", "order")
             .select("mask", "shared", "fingerprint", "node")
             .mapInArrow(lambda b: _links(b, bits), "a long, b long"))
    groups = stored(classes.join(components(links), "node", "left")
                    .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return marked.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
