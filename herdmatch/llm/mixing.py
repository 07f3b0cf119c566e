"""Mixing sources to target weights by weighted fair queueing, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdmatch.sources.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
# A source's running total is summed by slices of its shuffled order first, so no task needs a whole source.
SLICE_BITS = 12


def source_targets(sized: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Per source its size, and the target that shares the total size by weight.

    Sources take ``weights`` in turn, in code point order with null last. No target exceeds ``max_repeats``
    times the source; what is cut off goes to the others by weight. The common level (words per unit of
    weight) is where sources, in order of the level at which they fill up, stop filling up.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * float(max_repeats)
    by_level = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    level = left / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", turn).withColumn("_level", level)
            .select("source", "source_size",
                    F.least(full, F.max("_level").over(everything) * F.col("weight")).alias("target")))


def mixture(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
            weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 7,
            row: str | None = None) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies, finish_time``.

    Sizes are words. Each source queues its documents in an order shuffled by ``seed``, again and again up to
    ``max_repeats`` times. A document's virtual finish time is its source's running total divided by the
    source's target; the mix takes, from all queues together, what lies mostly before time 1, when the budget
    is used up. ``finish_time`` is that of the first copy. Null texts have size 0; a null source is a source.
    ``row`` names a column that numbers the rows; it is returned too, and places rows without an id in the queue.
    """
    numbers = [row] if row else []
    sized = stored(docs.select(*numbers, F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                               F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    order = F.xxhash64("doc_id", F.lit(seed))
    if row:
        order = F.when(F.col("doc_id").isNull(), F.xxhash64(row, F.lit(seed))).otherwise(order)
    queued = (sized.withColumn("_order", order)
              .withColumn("_slice", F.shiftrightunsigned("_order", 64 - SLICE_BITS)))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (queued.groupBy("source", "_slice").agg(F.sum("size").alias("_sum"))
              .select(F.col("source").alias("_from"), F.col("_slice").alias("_part"),
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = (Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "size", *numbers)
              .rowsBetween(Window.unboundedPreceding, 0))
    targets = source_targets(sized, weights, max_repeats).withColumnRenamed("source", "_named")
    total = F.col("_before") + F.col("_total")
    copies = F.floor((F.col("target") - total + F.col("size") / 2) / F.col("source_size")) + 1
    return (queued.withColumn("_total", F.sum("size").over(within))
            .join(slices, F.col("source").eqNullSafe(F.col("_from")) & (F.col("_slice") == F.col("_part")))
            .join(targets, F.col("source").eqNullSafe(F.col("_named")))
            .select(*numbers, "doc_id", "source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.least(F.greatest(copies, F.lit(0)), F.lit(max_repeats)))
                    .otherwise(0).cast("int").alias("copies"),
                    F.when(F.col("target") > 0, total / F.col("target")).alias("finish_time")))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of the mix with the columns of ``docs``, repeats included, in order of virtual finish time.

    Rows are told apart by a number of their own, so they need no id and may share one.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    plan = mixture(numbered, doc_id, row="_row", **options).where("copies > 0").select(
        "_row", F.col("copies").alias("_copies"), F.col("finish_time").alias("_time"), F.col("source_size").alias("_size"),
        F.col("target").alias("_target"))
    rows = numbered.join(plan, "_row")
    again = F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_copy")
    return (rows.select(*docs.columns, "_time", "_size", "_target", again)
            .orderBy(F.col("_time") + F.col("_copy") * F.col("_size") / F.col("_target"), doc_id)
            .select(*docs.columns))
