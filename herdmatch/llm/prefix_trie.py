"""The trie of conversation prefixes: which openings conversations share, and what a shared opening saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdmatch.sources.scratch import stored

ROOT = ""
OUTPUT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def path_key(start: Column, turns: Column) -> Column:
    """Names the node that ``turns`` lead to from the node named ``start``."""
    return F.aggregate(turns, start, lambda key, turn: F.md5(F.concat(key, turn["id"])))


def by_prefix(rows: DataFrame, width: int, totals: str) -> DataFrame:
    """``totals`` of ``rows`` for every prefix of their turns ``t0``, ``t1``, ... below their node ``above``.

    One ROLLUP aggregates all prefixes. ``level`` is a prefix's length; groups of rows that end before it are no
    prefixes of that length and go. ``key`` and ``parent`` name the prefix's node and the one before it.
    """
    columns = [f"t{i}" for i in range(width)]
    found = rows.sparkSession.sql(
        f"SELECT above, {', '.join(columns)}, {width} - bit_count(grouping_id()) AS level, {totals} "
        f"FROM {{rows}} GROUP BY above, ROLLUP({', '.join(columns)})", rows=rows)
    turns = F.filter(F.array(*columns), lambda t: t.isNotNull())
    whole = found.where(F.size(turns) == F.col("level"))
    return whole.withColumns({"key": path_key(F.col("above"), turns),
                              "parent": path_key(F.col("above"), F.slice(turns, 1, F.greatest("level", F.lit(1)) - 1))})


def digests(convs: DataFrame) -> DataFrame:
    """(key, n_ends, ends_sha256) of the conversations that end at each node.

    Ids are sorted and joined in pieces of neighbouring ids, each of bounded size; the digest of a node is fed one
    piece after the other, so the ids of a node with very many copies are never held together.
    """
    joined = convs.groupBy(F.col("end").alias("key"), F.shiftright("conv_id", 16).alias("piece")).agg(
        F.count("*").alias("n"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, n, sha = None, 0, None
        for batch in batches:
            done = []
            for key, more, ids in zip(batch["key"], batch["n"], batch["ids"]):
                if key != at:
                    if at is not None:
                        done.append((at, n, sha.hexdigest()))
                    at, n, sha = key, 0, hashlib.sha256()
                sha.update(("," if n else "").encode() + ids.encode())
                n += more
            yield pd.DataFrame(done, columns=["key", "n_ends", "ends_sha256"])
        if at is not None:
            yield pd.DataFrame([(at, n, sha.hexdigest())], columns=["key", "n_ends", "ends_sha256"])

    return (joined.repartition("key").sortWithinPartitions("key", "piece").select("key", "n", "ids")
            .mapInPandas(digest, "key string, n_ends long, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, width: int = 8) -> DataFrame:
    """One row per distinct prefix of ``conversations`` (conv_id long, turns array<struct<role, text>>).

    A node stands for the conversations that start with its turns, the root for all of them, those without turns
    included. ``conv_id`` is the smallest of them and, with ``depth``, names the node; ``parent_conv_id`` is the
    node one turn shorter. ``n_leaves`` counts the ends of the subtree, and ``saved_tokens`` sums over it the
    characters of each node's last text that need not be read again for its other conversations. ``ends_sha256``
    digests the sorted ids of conversations that consist of exactly the node's turns.

    Turns are compared in blocks of ``width``. Only conversations that still share their node go on to the next
    block, which starts from that node; the rest of the others is a chain without branches.

    Null turns, roles and texts count as empty, a null ``conv_id`` as the smallest long. Rows with equal ids are
    conversations of their own. No conversations give no nodes.
    """
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    ids = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t))).alias("id"),
        F.length(text(t)).cast("long").alias("chars")))
    convs = stored(conversations.select(F.coalesce("conv_id", F.lit(-2 ** 63)).alias("conv_id"), ids.alias("turns"))
                   .select("conv_id", "turns", F.lit(ROOT).alias("above"), path_key(F.lit(ROOT), F.col("turns")).alias("end")))
    ends = stored(digests(convs))

    blocks, chains, rows, base = [], [], convs, 0
    while True:
        turns = [F.get("turns", F.lit(base + i)).alias(f"t{i}") for i in range(width)]
        nodes = by_prefix(rows.select("conv_id", "above", *turns), width, "count(*) AS n_convs, min(conv_id) AS conv_id")
        blocks.append(stored(nodes.where((F.col("level") > 0) | F.lit(base == 0))))
        last = blocks[-1].where(F.col("level") == width)
        longer = (rows.where(F.size("turns") > base + width)
                  .withColumn("above", path_key(F.col("above"), F.slice("turns", base + 1, width))))
        alone = last.where("n_convs = 1").select(F.col("key").alias("above"))
        depths = F.explode(F.sequence(F.lit(base + width + 1), F.size("turns"))).alias("depth")
        chains.append(longer.join(alone, "above", "left_semi").select("conv_id", F.size("turns").alias("n"), depths))
        rows = stored(longer.join(last.where("n_convs > 1").select(F.col("key").alias("above")), "above", "left_semi"))
        base += width
        if rows.isEmpty():
            break

    below, trie = None, None
    for number, nodes in reversed(list(enumerate(blocks))):
        at_edge = F.col("level") == width
        own = nodes.join(ends.select("key", "n_ends"), "key", "left").withColumn("n_ends", F.coalesce("n_ends", F.lit(0)))
        # A single conversation that goes on below the block is a chain with one leaf.
        own = own.withColumns({
            "chain": (at_edge & (F.col("n_convs") == 1) & (F.col("n_ends") == 0)).cast("long"),
            "saved": (F.col("n_convs") - 1) * F.coalesce(*[F.col(f"t{i}")["chars"] for i in reversed(range(width))], F.lit(0))})
        own = own.withColumn("leaves", F.when(F.col("n_convs") == F.col("n_ends"), F.lit(1)).otherwise(F.col("chain")))
        if below is not None:
            own = own.join(below, "key", "left").withColumns({
                "saved": F.col("saved") + F.coalesce("saved_below", F.lit(0)),
                "leaves": F.col("leaves") + F.coalesce("leaves_below", F.lit(0))})
        # A node has the smallest id and the most conversations of its subtree.
        summed = stored(by_prefix(own.drop("key", "parent", "level"), width,
                                  "min(conv_id) AS conv_id, max(n_convs) AS n_convs, sum(leaves) AS n_leaves, "
                                  "sum(saved) AS saved_tokens"))
        below = summed.where("level = 0").select("key", F.col("saved_tokens").alias("saved_below"),
                                                 F.col("n_leaves").alias("leaves_below"))
        part = summed.where((F.col("level") > 0) | F.lit(number == 0)).select(
            "key", F.when((F.col("level") > 0), F.col("parent")).alias("parent"), "conv_id", "n_convs", "n_leaves", "saved_tokens",
            (F.col("level") + number * width).alias("depth"), (F.col("level") == width).alias("edge"))
        trie = part if trie is None else trie.unionByName(part)

    children = trie.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    known = trie.join(children, "key", "left").join(ends, "key", "left")
    lone = F.col("edge") & (F.col("n_convs") == 1) & F.col("n_ends").isNull()
    known = known.withColumns({
        "n_children": F.coalesce("n_children", lone.cast("long"), F.lit(0)),
        "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))})
    parents = trie.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    result = known.join(parents, "parent", "left").select(*OUTPUT)
    for chain in chains:
        is_end = F.col("depth") == F.col("n")
        result = result.unionByName(chain.select(
            "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).alias("n_convs"),
            (~is_end).cast("long").alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
            F.sha2(F.when(is_end, F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256")))
    return result.select(*[F.col(c).cast("long") if c != "ends_sha256" else F.col(c) for c in OUTPUT])
