"""Looking back at past lookups: what was known then, which breed it favoured, and how that breed fits today."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdmatch.functions.text import nan_to_null, rule_text
from herdmatch.operators.candidates import clean_breeds, distinct_lookups, join_by_region, pair_with_breeds
from herdmatch.operators.rules import is_wet, label_for, label_from_total, temperature_band, top_per_key, with_rule_points
from herdmatch.operators.snapshots import CLIMATE_ORDER

_CLIMATE = ["temperature", "humidity", "rainfall"]
_SITE = ["disease_risk", "water_availability"]
_TRAITS = ["heat_tolerance", "cold_tolerance", "disease_resistance", "feed_requirement"]


def known_at(lookups: DataFrame, rows: DataFrame, arrived: str, order: list[str], values: list[str]) -> DataFrame:
    """Each lookup's ``lookup_id`` and ``known``: the last of its region's rows, by ``order``, that had arrived by ``requested_at``.

    ``known`` is null where none had. A running maximum in two steps: over the days of a region, then within the
    day of the lookup. So no task holds more than a day of one region's rows, however many the region has.
    """
    state = F.struct(*order, *values)
    events = rows.select("region_id", F.col(arrived).alias("at"), state.alias("state"), F.lit(None).cast("long").alias("lookup_id"))
    events = events.unionByName(lookups.select("region_id", F.col("requested_at").alias("at"), "lookup_id"), allowMissingColumns=True)
    events = events.withColumn("day", F.floor(F.unix_seconds("at") / 86_400))
    earlier = Window.partitionBy("region_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("region_id", "day").agg(F.max("state").alias("last"))
            .select("region_id", "day", F.max("last").over(earlier).alias("before")))
    # The window takes in rows of the same time, so what arrives at the moment of the lookup is known.
    so_far = F.max("state").over(Window.partitionBy("region_id", "day").orderBy("at"))
    asked = events.withColumn("today", so_far).where(F.col("lookup_id").isNotNull())
    return asked.join(days, ["region_id", "day"]).select("lookup_id", F.greatest("before", "today").alias("known"))


def _conditions() -> Column:
    """All that the points rule tells apart about a site: 24 different values at most."""
    watered = rule_text(F.col("water_availability")).isin("high", "medium")
    return F.concat_ws(" ", temperature_band(F.col("temperature")), is_wet(F.col("humidity"), F.col("rainfall")),
                       F.coalesce(watered, F.lit(False)), F.coalesce(rule_text(F.col("disease_risk")) == "high", F.lit(False)))


def past_advice(lookups: DataFrame, readings: DataFrame, site_rows: DataFrame, breeds: DataFrame, joined: DataFrame) -> DataFrame:
    """For each distinct lookup, the breed with the most rule points by what was known then, and its label then and now.

    ``joined`` has today's conditions. Breed and labels are null where no reading or no site record was known. Ties go
    to the smaller breed_id.
    """
    asked = distinct_lookups(lookups).select("lookup_id", "region_id", "requested_at")
    reading = known_at(asked, readings, "loaded_at", CLIMATE_ORDER, _CLIMATE).withColumnRenamed("known", "reading")
    site = known_at(asked, site_rows, "updated_at", ["updated_at"], _SITE).withColumnRenamed("known", "site")
    then = (asked.join(reading, "lookup_id").join(site, "lookup_id")
            .select(*asked.columns, F.col("reading.reading_id").alias("reading_id"), *[nan_to_null(F.col(f"reading.{c}")).alias(c) for c in _CLIMATE],
                    *[F.col(f"site.{c}").alias(c) for c in _SITE], (F.col("reading").isNotNull() & F.col("site").isNotNull()).alias("_known")))
    then = then.withColumn("_conditions", F.when(F.col("_known"), _conditions()))

    # Lookups under like conditions get the same breed, so breeds are ranked once for each of the few conditions.
    examples = (then.where("_known").groupBy("_conditions")
                .agg(F.max(F.struct(*_CLIMATE, *_SITE)).alias("e")).select("_conditions", "e.*"))
    best = top_per_key(with_rule_points(pair_with_breeds(examples, clean_breeds(breeds))), "_conditions", "total_points", 1).select(
        "_conditions", F.col("breed_id").alias("advised_breed_id"), label_from_total(F.col("total_points")).alias("advised_label"), *_TRAITS)
    advised = then.select(*asked.columns, "reading_id", "_conditions").join(F.broadcast(best), "_conditions", "left")

    today = join_by_region(advised, joined.select("region_id", F.lit(True).alias("_joined"), *_CLIMATE, *_SITE), "left")
    current = F.when(F.col("_joined") & F.col("advised_breed_id").isNotNull(), label_for(*[F.col(c) for c in _CLIMATE]))
    return today.select("lookup_id", "region_id", "requested_at", "reading_id", "advised_breed_id", "advised_label",
                        current.alias("current_label"))
