"""Passages of at least ``width`` tokens that occur earlier in the corpus, found by distributed sorting.

Every text becomes runs of windows (see :mod:`herdmatch.llm.runs`). Runs are range-partitioned by
sampled splitters on their anchor, sorted, and compared with their neighbours:

* a run whose content stands earlier is a repeat as a whole;
* a run that shares its anchor with different content may repeat in part, so its text is cut into
  shorter runs that go through the same comparison, down to single windows.

The sort order ends with the position, so a passage found in a third of all documents spreads over
many partitions; no task needs a whole group. What a partition cannot settle because its first or last
anchor may continue next door is compared again across the boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdmatch.llm.runs import chunked, digests, runs

# A run's shape is its number of windows times the width, plus the tokens from its first window to its anchor.
RUN = "anchor long, content long, doc_id long, start long, shape int"
_NAMES = ["anchor", "content", "doc_id", "start", "shape"]
_SALT = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokens:
    """How a text's bytes become tokens, and which repeats count.

    ``split`` gives one number per token, ``hashed`` spreads such numbers over 64 bits. ``width`` tokens
    make a window, ``gram`` (a power of two) an anchor. Partly repeated runs are cut to ``cuts`` windows in
    turn, ending with 1. ``within``: an earlier place in the same document counts too.
    """

    split: Callable[[bytes], np.ndarray]
    hashed: Callable[[np.ndarray], np.ndarray]
    width: int
    gram: int
    cuts: tuple[int, ...]
    within: bool


def _batch(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, start: np.ndarray,
           shape: np.ndarray) -> pa.RecordBatch:
    columns = [anchor.view(np.int64), content.view(np.int64), doc.astype(np.int64), start, shape.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _NAMES)


def _first_runs(batches: Iterator[pa.RecordBatch], how: Tokens) -> Iterator[pa.RecordBatch]:
    texts = ((key, how.split(body.as_py())) for b in batches
             for key, body in zip(b.column(0).to_pylist(), b.column(1)) if body.is_valid)
    for tokens, piece, ids, offset in chunked(texts, how.width):
        first, windows, anchor, key = runs(how.hashed(tokens), piece, how.width, how.gram)
        lead = anchor - first
        content = digests(tokens, first, first + windows - 1 + how.width) ^ lead.astype(np.uint64) * _SALT
        yield _batch(key, content, ids[piece[first]], first + offset[piece[first]], windows * how.width + lead)


def _cut_runs(batches: Iterator[pa.RecordBatch], how: Tokens, size: int) -> Iterator[pa.RecordBatch]:
    """Cuts each document's listed runs at multiples of ``size`` windows from their anchor.

    Equal windows stand equally far from their anchor, so they meet under one key: the tokens that all
    windows of the cut share.
    """
    for b in batches:
        b = b.filter(b.column(2).is_valid())
        for key, body, found in zip(b.column(0).to_pylist(), b.column(1), b.column(2)):
            tokens, found = how.split(body.as_py()), found.values
            start, windows, lead = (found.field(k).to_numpy().astype(np.int64) for k in range(3))
            known = start + windows - 1 + how.width <= len(tokens)
            start, windows, lead = start[known], windows[known], lead[known]
            nearest, furthest = (lead - windows + 1) // size, lead // size
            parts = furthest - nearest + 1
            run = np.repeat(np.arange(len(start)), parts)
            cut = furthest[run] - (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts))
            anchor = (start + lead)[run]
            first = np.maximum(start[run], anchor - (cut + 1) * size + 1)
            last = np.minimum((start + windows - 1)[run], anchor - cut * size)
            shared = digests(tokens, anchor - cut * size, anchor - (cut + 1) * size + 1 + how.width)
            content = digests(tokens, first, last + how.width) * _SALT ^ (anchor - first).astype(np.uint64)
            yield _batch(shared ^ (cut + 1).astype(np.uint64) * _SALT, content, np.full(len(run), key, np.int64),
                         first, (last - first + 1) * how.width + anchor - first)


def _compare(batches: Iterator[pa.RecordBatch], within: bool) -> Iterator[pa.RecordBatch]:
    """Compares the sorted runs of one partition; keeps repeats and runs that need a closer look."""
    held: list[np.ndarray] | None = None
    opening = True
    for b in batches:
        rows = [c.to_numpy(zero_copy_only=False) for c in b.columns]
        if held is not None:
            rows = [np.concatenate(x) for x in zip(held, rows)]
        if not len(rows[0]):
            continue
        cut = int(np.searchsorted(rows[0], rows[0][-1]))
        held = [c[cut:] for c in rows]
        if cut:
            yield _judged([c[:cut] for c in rows], within, opening, False)
            opening = False
    if held is not None and len(held[0]):
        yield _judged(held, within, opening, True)


def _judged(rows: list[np.ndarray], within: bool, opening: bool, closing: bool) -> pa.RecordBatch:
    anchor, content, doc, start = rows[:4]
    new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
    new_content = new_anchor | np.r_[True, content[1:] != content[:-1]]
    first = np.flatnonzero(new_content)[np.cumsum(new_content) - 1]
    repeat = doc > doc[first]
    if within:
        repeat |= start > start[first]
        repeat &= (doc != doc[first]) | (start != start[first])
    group = np.cumsum(new_anchor) - 1
    open_group = np.bincount(group, new_content) > 1
    open_group[0] |= opening
    open_group[-1] |= closing
    kept = repeat | open_group[group]
    columns = [pa.array(c[kept]) for c in rows] + [pa.array(repeat[kept])]
    return pa.RecordBatch.from_arrays(columns, [*_NAMES, "repeat"])


def _settled(found: DataFrame, within: bool) -> DataFrame:
    order = ["anchor", "content", "doc_id", "start"]
    return (found.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(lambda batches: _compare(batches, within), RUN + ", repeat boolean"))


def _listed(found: DataFrame) -> DataFrame:
    return found.groupBy("_id").agg(F.collect_list(F.struct("start", "windows", "lead")).alias("_runs"))


def with_repeated_runs(docs: DataFrame, doc_id: str, text: str, how: Tokens) -> DataFrame:
    """One row per row of ``docs``: its columns in ``_row``, its bytes in ``_body``, its repeated runs in ``_runs``.

    A run covers the tokens from ``start`` to ``start + windows - 1 + width``; ``_runs`` is null where nothing
    repeats. Rows without a ``doc_id`` neither have nor cause repeats; rows that share one are one document.
    """
    # One exchange of the texts serves every join below: each reads the same columns by the same key.
    by_id = docs.select(F.col(doc_id).cast("long").alias("_id"),
                        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_body"),
                        F.struct("*").dropFields(text).alias("_row") if len(docs.columns) > 1
                        else F.struct(F.lit(0).alias("_none")).alias("_row")).repartition("_id")
    bodies = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    found = _settled(bodies.mapInArrow(lambda b: _first_runs(b, how), RUN), how.within)
    places = [F.col("doc_id").alias("_id"), "start", F.expr(f"int(shape div {how.width})").alias("windows"),
              (F.col("shape") % how.width).alias("lead")]
    repeats = found.where("repeat").select(*places)
    for size in how.cuts:
        closer = by_id.join(_listed(found.where("NOT repeat").select(*places)), "_id", "left")
        found = _settled(closer.select("_id", "_body", "_runs", "_row").mapInArrow(
            lambda b, size=size: _cut_runs(b, how, size), RUN), how.within)
        repeats = repeats.unionByName(found.where("repeat").select(*places))
    # Single windows left over stand first or last in a partition: a few for each.
    place = F.struct("doc_id", "start") if how.within else F.col("doc_id")
    across = (found.where("NOT repeat").withColumn("_place", place)
              .withColumn("_first", F.min("_place").over(Window.partitionBy("anchor", "content")))
              .where("_place > _first").select(*places))
    return by_id.join(_listed(repeats.unionByName(across)), "_id", "left")
