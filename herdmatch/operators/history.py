"""How labels move as readings arrive: label changes between a region's last two readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdmatch.functions.text import nan_to_null
from herdmatch.operators.candidates import clean_breeds, pair_with_breeds
from herdmatch.operators.rules import is_wet, label_for, temperature_band
from herdmatch.operators.snapshots import CLIMATE_ORDER

_RULE_CLIMATE = ["temperature", "humidity", "rainfall"]


def last_two_readings(readings: DataFrame) -> DataFrame:
    """Per region with two distinct readings: the current (``cur``) and the previous one (``prev``).

    Spark applies the limit on the rank inside every task before the shuffle,
    so a region holding many readings sends a few rows per task. Copies of a
    reading share its rank.
    """
    rec = F.struct(*[F.col(c) for c in CLIMATE_ORDER], *[F.col(c) for c in _RULE_CLIMATE])
    recency = F.dense_rank().over(Window.partitionBy("region_id").orderBy(F.col("r").desc()))
    return (readings.select("region_id", rec.alias("r")).withColumn("_recency", recency).where("_recency <= 2")
            .groupBy("region_id").agg(F.max("r").alias("cur"), F.min("r").alias("prev")).where("cur > prev"))


def label_changes(readings: DataFrame, sites_now: DataFrame, breeds: DataFrame) -> DataFrame:
    """(region, breed) pairs whose label differs between the previous and current reading.

    Regions whose readings the rule does not tell apart cannot change a label and go first. The others'
    readings are combined with the current site record and every breed on the same row, so each pair gets both
    labels in one projection with no further shuffle.
    """
    two = last_two_readings(readings)
    sites = sites_now.select("region_id", "disease_risk", "water_availability")
    rows = two.join(sites, "region_id").select(
        "region_id", "disease_risk", "water_availability",
        F.col("prev.reading_id").alias("previous_reading_id"),
        F.col("cur.reading_id").alias("current_reading_id"),
        *[nan_to_null(F.col(f"prev.{c}")).alias(f"prev_{c}") for c in _RULE_CLIMATE],
        *[nan_to_null(F.col(f"cur.{c}")).alias(f"cur_{c}") for c in _RULE_CLIMATE])
    before, now = (F.struct(temperature_band(F.col(f"{when}_temperature")), is_wet(F.col(f"{when}_humidity"), F.col(f"{when}_rainfall")))
                   for when in ("prev", "cur"))
    rows = rows.where(before != now)
    pairs = pair_with_breeds(rows, clean_breeds(breeds))
    labelled = pairs.withColumns({
        "previous_label": label_for(*[F.col(f"prev_{c}") for c in _RULE_CLIMATE]),
        "current_label": label_for(*[F.col(f"cur_{c}") for c in _RULE_CLIMATE])})
    return labelled.where(F.col("previous_label") != F.col("current_label")).select(
        "region_id", "breed_id", "previous_reading_id", "current_reading_id",
        "previous_label", "current_label")
