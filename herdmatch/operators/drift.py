"""Monthly drift of what-if conditions away from the stored regions (population stability index)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdmatch.operators.candidates import ZONE_MEASURES

BINS, LEAST_SHARE = 10, 0.0001
# Ranks are counted in slices of the value range, so no task ranks all regions.
_EDGES = [i / 64 for i in range(1, 64)]
_DAY = 86_400_000_000  # microseconds


def _by_measure(rows: DataFrame, *keep: str) -> DataFrame:
    return rows.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in ZONE_MEASURES])))


def _below(limits: str) -> Column:
    return F.size(F.filter(limits, lambda limit: limit < F.col("value")))


def _shares(n: Column) -> Column:
    """Share of ``n`` rows in each bin, as one array; each bin includes its upper cut."""
    return F.array(*[F.sum(F.when(_below("cuts") == b, n).otherwise(0)) / F.sum(n) for b in range(BINS)])


def reference_bins(regions: DataFrame) -> DataFrame:
    """Per measure its ``cuts`` (the smallest values that 1, 2, ... tenths of the regions do not exceed) and ``shares``."""
    counts = _by_measure(regions).groupBy("measure", "value").agg(F.count("*").alias("n"))
    edges = counts.groupBy("measure").agg(F.percentile_approx("value", _EDGES).alias("edges"), F.sum("n").alias("total"))
    sliced = counts.join(edges, "measure").withColumn("slice", _below("edges")).drop("edges")
    before = Window.partitionBy("measure").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (sliced.groupBy("measure", "slice").agg(F.sum("n").alias("n"))
              .select("measure", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("measure", "slice").orderBy("value")
    ranked = (sliced.withColumn("within", F.sum("n").over(within)).join(slices, ["measure", "slice"])
              .withColumn("rank", F.col("before") + F.col("within")))
    cuts = ranked.groupBy("measure").agg(F.array(*[
        F.min(F.when(BINS * F.col("rank") >= k * F.col("total"), F.col("value"))) for k in range(1, BINS)]).alias("cuts"))
    shares = counts.join(cuts, "measure").groupBy("measure").agg(_shares(F.col("n")).alias("shares"))
    return cuts.join(shares, "measure")


def monthly_drift(requests: DataFrame, regions: DataFrame) -> DataFrame:
    """``month, measure, n_requests, drift`` of ``requests`` (submitted_at and the measures) against ``regions``.

    Months are those of UTC. Drift sums (p - q) ln(p / q) over ten bins, p being the month's share and q that of the
    regions; it is zero when both agree. Requests without a time belong to no month.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("submitted_at") / _DAY).cast("int"))
    months = _by_measure(requests.where("submitted_at IS NOT NULL").withColumn("month", F.trunc(day, "month")), "month")
    typed = (months.join(reference_bins(regions), "measure").groupBy("month", "measure")
             .agg(F.count("*").alias("n_requests"), _shares(F.lit(1)).alias("typed"), F.first("shares").alias("stored")))

    def part(p: Column, q: Column) -> Column:
        p, q = F.greatest(p, F.lit(LEAST_SHARE)), F.greatest(q, F.lit(LEAST_SHARE))
        return (p - q) * F.log(p / q)

    drift = F.aggregate(F.zip_with("typed", "stored", part), F.lit(0.0), lambda total, x: total + x)
    return typed.select("month", "measure", "n_requests", drift.alias("drift"))
