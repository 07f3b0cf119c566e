"""How far the sources of a language differ in their words, from exact counts over whole texts."""

from __future__ import annotations

import pickle
import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from herdmatch.llm.perfect_hash import PerfectHash, hashes
from herdmatch.sources.scratch import stored

LETTERS = string.ascii_letters.encode()
# Other ASCII characters part terms; A-Z become a-z, and characters beyond ASCII stay.
TO_TERMS = bytes((c | 32 if 65 <= c <= 90 else c) if c > 127 or c in LETTERS else 32 for c in range(256))
SCALE, PRIOR = 1_000_000_000, 5


def terms(text: bytes) -> list[bytes]:
    return text.translate(TO_TERMS).split()


def document_counts(docs: DataFrame, most: int = 500_000) -> DataFrame:
    """(lang, term, n_docs) of every term; a task hands its counts on whenever it holds ``most`` terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)

        def counted():
            for lang, own in found.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(own), pa.string()), pa.array(list(own), pa.binary()),
                    pa.array(list(own.values()), pa.int64())], ["lang", "term", "n_docs"])
            found.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                found[lang].update(set(terms(text.as_py())))
            if sum(map(len, found.values())) > most:
                yield from counted()
        yield from counted()

    return (docs.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(count, "lang string, term binary, n_docs long")
            .groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs")))


def hash_shards(kept: DataFrame, shard_terms: int) -> DataFrame:
    """Perfect hashes of ``kept`` (lang, term): (lang, shard, n_shards, n_terms, terms in slot order, hash).

    A language's terms are dealt to shards of about ``shard_terms`` by their hash.
    """
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = PerfectHash(list(rows["term"]))
        return pd.DataFrame({"lang": [key[0]], "shard": [key[1]], "n_shards": [rows["n_shards"].iloc[0]], "n_terms": [len(rows)],
                             "terms": [found.keys.to_pylist()], "hash": [pickle.dumps(found)]})

    sizes = kept.groupBy("lang").agg(F.ceil(F.count("*") / shard_terms).alias("n_shards"))
    dealt = kept.join(sizes, "lang").withColumn("shard", F.expr("pmod(xxhash64(term), n_shards)"))
    return dealt.groupBy("lang", "shard").applyInPandas(
        build, "lang string, shard long, n_shards long, n_terms long, terms array<binary>, hash binary")


def recount(docs: DataFrame, shards: DataFrame, broadcast_terms: int, most_slots: int = 4_000_000) -> DataFrame:
    """(lang, source, shard, slot, n): how often each source has each term of ``shards``; terms it lacks have no row.

    Every pass over the texts gets perfect hashes of ``broadcast_terms`` terms at most, or one shard. A task counts in one dense
    array for each source and shard, and hands the counts on whenever its arrays hold ``most_slots`` slots.
    """
    context = docs.sparkSession.sparkContext
    rounds, room = [], 0
    for lang, shard, n in shards.select("lang", "shard", "n_terms").orderBy("lang", "shard").toLocalIterator():
        if n > room:
            rounds.append([])
            room = max(broadcast_terms, n)
        rounds[-1].append((lang, shard))
        room -= n

    def one_pass(chosen: list[tuple[str, int]]) -> DataFrame:
        wanted = docs.sparkSession.createDataFrame(chosen, "lang string, shard long")
        rows = shards.select("lang", "shard", "n_shards", "hash").join(F.broadcast(wanted), ["lang", "shard"]).collect()
        index = context.broadcast({(r.lang, r.shard): (r.n_shards, bytes(r.hash)) for r in rows})
        return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
            counter(index, most_slots), "lang string, source string, shard long, slot long, n long")

    found = None
    for chosen in rounds:
        counts = one_pass(chosen)
        found = counts if found is None else found.unionByName(counts)
    if found is None:
        return docs.sparkSession.createDataFrame([], "lang string, source string, shard long, slot long, n long")
    return found.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))


def counter(index, most_slots: int):
    """The task of :func:`recount` for the broadcast perfect hashes ``index``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = {at: pickle.loads(body) for at, (_, body) in index.value.items()}
        n_shards = {lang: n for (lang, _), (n, _) in index.value.items()}
        slots: dict[tuple, np.ndarray] = {}

        def counted():
            for (lang, source, shard), own in slots.items():
                at = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at), pa.string()), pa.array([source] * len(at), pa.string()),
                     pa.array(np.full(len(at), shard)), pa.array(at), pa.array(own[at])],
                    ["lang", "source", "shard", "slot", "n"])
            slots.clear()

        for batch in batches:
            found: dict[tuple, Counter] = defaultdict(Counter)
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
                if lang in n_shards:
                    found[lang, source].update(terms(text.as_py()))
            for (lang, source), own in found.items():
                words, times = list(own), np.fromiter(own.values(), np.int64, len(own))
                one, two = hashes(words)
                dealt = one.view(np.int64) % n_shards[lang]
                for shard in np.unique(dealt).tolist():
                    known = hashed.get((lang, shard))
                    if known is None:
                        continue
                    here = np.flatnonzero(dealt == shard)
                    slot = known.find([words[i] for i in here], one[here], two[here])
                    if (lang, source, shard) not in slots:
                        slots[lang, source, shard] = np.zeros(len(known), np.int64)
                    slots[lang, source, shard][slot[slot >= 0]] += times[here][slot >= 0]
                if sum(map(len, slots.values())) > most_slots:
                    yield from counted()
        yield from counted()
    return count


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """1 and the smoothed share of a term in ``SCALE`` parts, rounded down; exact for counts of any size."""
    def exact(c: Column) -> Column:
        return c.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", exact(F.lit(SCALE)) * exact(count + PRIOR), exact(total + PRIOR * n_terms))


def distances(counts: DataFrame, groups: DataFrame, block: int = 2048) -> DataFrame:
    """(lang, source, item, value): summed differences of all shares between two sources that have terms.

    ``counts`` have the shares ``p`` that are not ``absent``, a source's share of a term it lacks. Blocks of terms are compared apart, so
    a task holds ``block`` shares of each source of a language.
    """
    def compare(key: tuple, rows: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        names = sources["source"].tolist()
        if not names or not len(rows):
            return pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})
        at = {name: i for i, name in enumerate(names)}
        slots, column = np.unique(rows["slot"], return_inverse=True)
        table = np.repeat(sources["absent"].to_numpy(np.int64)[:, None], len(slots), axis=1)
        table[rows["source"].map(at).to_numpy(), column] = rows["p"]
        found = [np.abs(table - own).sum(axis=1) for own in table]
        return pd.DataFrame({"lang": key[0], "source": np.repeat(names, len(names)), "item": names * len(names),
                             "value": np.concatenate(found)})

    blocks = counts.select("lang", "shard", F.expr(f"slot div {block}").alias("block"), "source", "slot", "p")
    each = (blocks.select("lang", "shard", "block").distinct().join(groups.select("lang", "source", "absent"), "lang")
            .toDF("in_lang", "in_shard", "in_block", "source", "absent"))
    parts = (blocks.groupBy("lang", "shard", "block").cogroup(each.groupBy("in_lang", "in_shard", "in_block"))
             .applyInPandas(compare, "lang string, source string, item string, value long"))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50, shard_terms: int = 100_000,
                      broadcast_terms: int = 2_000_000) -> DataFrame:
    """How the sources of each language differ: (lang, source, part, item, value, rank).

    ``docs`` has lang, source and text; null counts as empty. Terms are runs of letters and of characters beyond
    ASCII, with A-Z lower-cased. A language keeps the terms of at least ``min_docs`` of its documents, and each of its sources gives
    every kept term a smoothed share. Rows with ``part`` 'pair' compare a source with every other one of its language: ``value``
    sums the differences of all shares. Rows with 'term' name the ``top`` terms whose share exceeds that in the whole
    language most. Ranks count from 1, ties in the order of ``item``.

    The kept terms come from exact document counts. They are then counted again in dense arrays, whose places a minimal perfect hash
    gives; it is broadcast in rounds of ``broadcast_terms`` terms, each with its own pass over the texts.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = document_counts(docs).where(F.col("n_docs") >= min_docs).select("lang", "term")
    shards = stored(hash_shards(stored(kept), shard_terms))
    counts = stored(recount(docs, shards, broadcast_terms))

    words = shards.select("lang", "shard", F.posexplode("terms").alias("slot", "item")).withColumn("item", F.col("item").cast("string"))
    sizes = shards.groupBy("lang").agg(F.sum("n_terms").alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
              .fillna(0, ["total", "n_terms"]))
    groups = stored(groups.withColumn("absent", F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("total"), F.col("n_terms")))))
    shared = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("n_terms")))

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source <> item")
             .join(distances(shared, groups), ["lang", "source", "item"], "left").fillna(0, ["value"]))

    whole = counts.groupBy("lang", "shard", "slot").agg(F.sum("n").alias("n_lang"))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    usual = whole.join(langs, "lang").join(sizes, "lang").select(
        "lang", "shard", "slot", share(F.col("n_lang"), F.col("lang_total"), F.col("n_terms")).alias("q"))
    leading = (shared.join(usual, ["lang", "shard", "slot"]).where("p > q").join(words, ["lang", "shard", "slot"])
               .select("lang", "source", "item", (F.col("p") - F.col("q")).alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    best = leading.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.unionByName(best.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
