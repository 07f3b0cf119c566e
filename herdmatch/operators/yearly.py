"""How a changing climate changes which breeds fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdmatch.operators.candidates import clean_breeds, pair_with_breeds
from herdmatch.operators.rules import label_for, label_from_total, top_per_key, with_rule_points
from herdmatch.operators.validation import CLIMATE_RANGES

_MEASURES = ["temperature", "humidity", "rainfall"]


def yearly_means(readings: DataFrame) -> DataFrame:
    """Mean temperature, humidity and rainfall per region and UTC year, over plausible values only.

    Copies of a reading count once.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / 86_400).cast("int"))
    means = [F.avg(F.when(F.col(m).between(*CLIMATE_RANGES[m]), F.col(m))).alias(m) for m in _MEASURES]
    return (readings.dropDuplicates(["reading_id"]).withColumn("year", F.year(day))
            .groupBy("region_id", "year").agg(*means))


def yearly_climate(readings: DataFrame) -> DataFrame:
    """:func:`yearly_means` with four decimals, so the order of addition cannot change a label."""
    return yearly_means(readings).withColumns({m: F.round(m, 4) for m in _MEASURES})


def projected_climate(readings: DataFrame, years_ahead: int = 5) -> DataFrame:
    """Each region's temperature, humidity and rainfall ``years_ahead`` years after the latest year with readings.

    From three yearly means on, a measure follows their least-squares line; one or two give their mean, none gives
    null. Values are cut to the measure's plausible range and have four decimals.
    """
    years = yearly_means(readings)
    target = years.agg((F.max("year") + years_ahead).alias("y")).scalar()

    def projected(measure: str):
        ahead = F.regr_intercept(F.col(measure), F.col("year") - F.col("_target"))  # years count from the target
        value = F.when(F.count(measure) >= 3, ahead).otherwise(F.avg(measure))
        low, high = CLIMATE_RANGES[measure]
        return F.when(value.isNotNull(), F.round(F.greatest(F.lit(low), F.least(F.lit(high), value)), 4)).alias(measure)

    return years.withColumn("_target", target).groupBy("region_id").agg(*[projected(m) for m in _MEASURES])


def outlook_recommendations(readings: DataFrame, joined: DataFrame, breeds: DataFrame, years_ahead: int = 5, n: int = 5) -> DataFrame:
    """The ``n`` breeds with the most rule points under each region's projected climate, with their label then and now."""
    now = joined.select("region_id", "disease_risk", "water_availability", *[F.col(m).alias(f"now_{m}") for m in _MEASURES])
    pairs = pair_with_breeds(now.join(projected_climate(readings, years_ahead), "region_id"), clean_breeds(breeds))
    top = top_per_key(with_rule_points(pairs), "region_id", "total_points", n)
    return top.select("region_id", "rank", "breed_id", F.col("total_points").alias("outlook_points"),
                      label_from_total(F.col("total_points")).alias("outlook_label"),
                      label_for(*[F.col(f"now_{m}") for m in _MEASURES]).alias("current_label"))


def breed_fit_by_year(readings: DataFrame, sites_now: DataFrame, breeds: DataFrame) -> DataFrame:
    """Per year and breed: regions with readings, and those where that year's climate makes the breed Best fit."""
    regions = yearly_climate(readings).join(
        sites_now.select("region_id", "disease_risk", "water_availability"), "region_id")
    label = label_for(*[F.col(m) for m in _MEASURES])
    return (pair_with_breeds(regions, clean_breeds(breeds)).groupBy("year", "breed_id", "breed_name")
            .agg(F.count(F.lit(1)).alias("n_regions"), F.count(F.when(label == 2, 1)).alias("n_best_fit"))
            .withColumn("best_fit_share", F.col("n_best_fit") / F.col("n_regions")))
