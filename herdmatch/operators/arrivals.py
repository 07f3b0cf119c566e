"""Climate readings that arrived after a newer reading of their region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdmatch.sources.scratch import stored

_DAY = 86_400_000_000  # microseconds


def late_readings_by_region(readings: DataFrame) -> DataFrame:
    """Per region: late readings, and the mean and largest delay of those in hours.

    A reading is late when another one of its region was loaded earlier but recorded later. Only the latest
    recording loaded before matters, so each day of loading is searched apart and earlier days count by their
    maximum: a region with many readings spreads over as many tasks as it has days.
    """
    rows = readings.dropDuplicates(["reading_id"]).select(
        "region_id", F.unix_micros("recorded_at").alias("recorded"), F.unix_micros("loaded_at").alias("loaded"))
    rows = rows.withColumn("day", F.floor(F.col("loaded") / _DAY))
    earlier_days = Window.partitionBy("region_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy("region_id", "day").agg(F.max("recorded").alias("newest"))
            .select("region_id", "day", F.max("newest").over(earlier_days).alias("newest_before")))
    earlier_today = Window.partitionBy("region_id", "day").orderBy("loaded").rangeBetween(Window.unboundedPreceding, -1)
    newest = F.greatest("newest_before", F.max("recorded").over(earlier_today))
    delay = F.when(newest > F.col("recorded"), (F.col("loaded") - F.col("recorded")) / 3_600_000_000)
    return (rows.join(days, ["region_id", "day"]).select("region_id", delay.alias("delay")).groupBy("region_id")
            .agg(F.count("delay").alias("n_late"), F.avg("delay").alias("mean_delay_hours"),
                 F.max("delay").alias("max_delay_hours")))


def _out_of_order(readings: DataFrame) -> DataFrame:
    """Readings that are ``late`` or that ``overtook`` a late one, with the day of loading. All others can't count."""
    rows = readings.dropDuplicates(["reading_id"]).select(
        "reading_id", "region_id", "recorded_at", "loaded_at", F.unix_micros("loaded_at").alias("at"),
        F.floor(F.unix_micros("loaded_at") / _DAY).alias("day"))
    by_day = Window.partitionBy("region_id")
    before, after = (by_day.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("day"), F.desc("day")))
    days = (rows.groupBy("region_id", "day").agg(F.max("recorded_at").alias("newest"), F.min("recorded_at").alias("oldest"))
            .select("region_id", "day", F.max("newest").over(before).alias("newest"), F.min("oldest").over(after).alias("oldest")))
    in_day = Window.partitionBy("region_id", "day")
    earlier, later = (in_day.orderBy(o).rangeBetween(Window.unboundedPreceding, -1) for o in (F.asc("at"), F.desc("at")))
    seen = rows.withColumns({"newest_today": F.max("recorded_at").over(earlier), "oldest_today": F.min("recorded_at").over(later)})
    return seen.join(days, ["region_id", "day"]).select(
        "reading_id", "region_id", "recorded_at", "loaded_at", "day",
        F.coalesce(F.greatest("newest", "newest_today") > F.col("recorded_at"), F.lit(False)).alias("late"),
        F.coalesce(F.least("oldest", "oldest_today") < F.col("recorded_at"), F.lit(False)).alias("overtook")).where("late OR overtook")


def late_readings(readings: DataFrame) -> DataFrame:
    """Each late reading with its delay in hours and ``newer_count``, the newer recordings of its region loaded before.

    The times of loading of a region's late and overtaking readings are numbered. Two numbers differ first at one binary digit,
    where the earlier has 0 and the later 1, so each pair of readings is counted at one level: there, readings whose higher digits
    agree form a block, and a running sum over recording times counts the block's newer recordings among the earlier half. A region
    has as many levels as its own numbers have digits. Blocks are counted by recording time first, so a region with very many readings
    is no larger than its distinct times, and no pairs are made.
    """
    in_day = Window.partitionBy("region_id", "day").orderBy("loaded_at")
    placed = stored(_out_of_order(readings)).withColumn("place", F.dense_rank().over(in_day))
    region = Window.partitionBy("region_id")
    earlier_days = region.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (placed.groupBy("region_id", "day").agg(F.max("place").alias("n"))
            .select("region_id", "day", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("before"),
                    F.length(F.bin(F.sum("n").over(region) - 1)).alias("levels")))
    numbered = stored(placed.join(days, ["region_id", "day"]).withColumn("place", F.col("place") + F.col("before") - 1)
                      .drop("day", "before"))

    each = numbered.withColumn("level", F.explode(F.sequence(F.lit(1), F.col("levels")))).withColumn(
        "later", F.expr("shiftright(place, level - 1) & 1")).where("IF(later = 1, late, overtook)")
    each = each.select("reading_id", "region_id", "recorded_at", "level", F.expr("shiftright(place, level)").alias("block"), "later")
    block = ["region_id", "level", "block"]
    newer = Window.partitionBy(*block).orderBy(F.desc("recorded_at")).rowsBetween(Window.unboundedPreceding, -1)
    times = each.groupBy(*block, "recorded_at").agg(F.sum(1 - F.col("later")).alias("earlier"))
    overtaken = times.withColumn("newer", F.sum("earlier").over(newer)).where("newer > 0").drop("earlier")
    counts = (each.where("later = 1").join(overtaken, [*block, "recorded_at"])
              .groupBy("reading_id").agg(F.sum("newer").alias("newer_count")))
    delay = (F.unix_micros("loaded_at") - F.unix_micros("recorded_at")) / 3_600_000_000
    return numbered.where("late").join(counts, "reading_id").select(
        "reading_id", "region_id", "recorded_at", "loaded_at", delay.alias("delay_hours"), "newer_count")
