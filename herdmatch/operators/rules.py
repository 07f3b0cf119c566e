"""The suitability points rule and the counts built on it.

The rule is a tree of ``F.when`` expressions, so labelling the grid is a
projection fused into the same code-generated stage as the join that makes
the grid. Text is matched after lower-casing only (``' High'`` matches
nothing), a null never matches, and a comparison with a null number is false;
NaN must already be null (the snapshot and breed readers see to that).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from herdmatch.functions.labels import label_name
from herdmatch.functions.text import rule_text

# Thresholds of the rule: hot at or above 35 °C, cold at or below 15 °C, wet
# at or above 75 % humidity or 1500 mm rainfall.
HOT_AT = 35.0
COLD_AT = 15.0
WET_HUMIDITY_AT = 75.0
WET_RAINFALL_AT = 1500.0

# Total points at or below which a pair is Not suitable, and at or above
# which it is Best fit; exactly in between is Moderately suitable.
NOT_SUITABLE_MAX = 1
BEST_FIT_MIN = 3

POINT_COLUMNS = ["temp_points", "moisture_points", "water_points", "disease_points"]


def _level_points(trait: Column, high: int, medium: int, low: int = 0) -> Column:
    t = rule_text(trait)
    return (F.when(t == "high", F.lit(high))
            .when(t == "medium", F.lit(medium))
            .when(t == "low", F.lit(low))
            .otherwise(F.lit(0)))


def temp_points(temperature: Column, heat: Column, cold: Column) -> Column:
    """Hot sites reward heat tolerance, cold sites cold tolerance, mild sites a medium one."""
    either_medium = (rule_text(heat) == "medium") | (rule_text(cold) == "medium")
    mild = F.when(either_medium, F.lit(1)).otherwise(F.lit(0))
    return (F.when(temperature >= HOT_AT, _level_points(heat, 2, 1))
            .when(temperature <= COLD_AT, _level_points(cold, 2, 1))
            .otherwise(mild))


def is_wet(humidity: Column, rainfall: Column) -> Column:
    """Humid or rainy site; a null measure never makes a site wet."""
    return F.coalesce((humidity >= WET_HUMIDITY_AT) | (rainfall >= WET_RAINFALL_AT), F.lit(False))


def moisture_points(humidity: Column, rainfall: Column, resistance: Column) -> Column:
    """Wet sites reward disease resistance more than dry ones."""
    return (F.when(is_wet(humidity, rainfall), _level_points(resistance, 2, 1))
            .otherwise(_level_points(resistance, 1, 1)))


def water_points(water: Column, feed: Column) -> Column:
    """Enough water favours medium/high feed needs; scarce water favours low needs."""
    watered = rule_text(water).isin("high", "medium")
    return (F.when(watered, _level_points(feed, 1, 1))
            .otherwise(_level_points(feed, 0, 0, 2)))


def disease_points(risk: Column, resistance: Column) -> Column:
    """High disease risk rewards high resistance and penalises low resistance."""
    return (F.when(rule_text(risk) == "high", _level_points(resistance, 1, 0, -1))
            .otherwise(F.lit(0)))


def rule_point_columns() -> dict[str, Column]:
    """The four point parts as named columns over grid column names."""
    c = F.col
    return {
        "temp_points": temp_points(c("temperature"), c("heat_tolerance"), c("cold_tolerance")),
        "moisture_points": moisture_points(c("humidity"), c("rainfall"), c("disease_resistance")),
        "water_points": water_points(c("water_availability"), c("feed_requirement")),
        "disease_points": disease_points(c("disease_risk"), c("disease_resistance")),
    }


def label_from_total(total: Column) -> Column:
    """0 for at most one point, 1 for exactly two, 2 for three or more."""
    return (F.when(total <= NOT_SUITABLE_MAX, F.lit(0))
            .when(total >= BEST_FIT_MIN, F.lit(2))
            .otherwise(F.lit(1)))


# One example (temperature, humidity, water, risk) for each kind of site that the rule tells apart.
_KINDS = [(t, h, water, risk) for t in (HOT_AT, COLD_AT, (HOT_AT + COLD_AT) / 2) for h in (WET_HUMIDITY_AT, 0.0)
          for water in ("high", "low") for risk in ("high", "low")]


def site_kind() -> Column:
    """Place of a site's conditions in the array that :func:`labels_by_kind` gives for each breed."""
    c = F.col
    band = F.when(c("temperature") >= HOT_AT, 0).when(c("temperature") <= COLD_AT, 1).otherwise(2)
    wet = F.when(is_wet(c("humidity"), c("rainfall")), 0).otherwise(1)
    water = F.when(rule_text(c("water_availability")).isin("high", "medium"), 0).otherwise(1)
    risk = F.when(rule_text(c("disease_risk")) == "high", 0).otherwise(1)
    return band * 8 + wet * 4 + water * 2 + risk


def labels_by_kind() -> Column:
    """``array<int>``: a breed's label for each kind of site, so that a pair needs no text comparison."""
    heat, cold, resistance, feed = (F.col(c) for c in ("heat_tolerance", "cold_tolerance", "disease_resistance", "feed_requirement"))
    return F.array(*[label_from_total(
        temp_points(F.lit(t), heat, cold) + moisture_points(F.lit(h), F.lit(0.0), resistance)
        + water_points(F.lit(water), feed) + disease_points(F.lit(risk), resistance)) for t, h, water, risk in _KINDS])


def with_rule_points(grid: DataFrame) -> DataFrame:
    """Add the four point parts and ``total_points`` (-1 to 7)."""
    parts = rule_point_columns()
    total = parts["temp_points"] + parts["moisture_points"] + parts["water_points"] + parts["disease_points"]
    return grid.withColumns({**parts, "total_points": total})


def with_labels(grid: DataFrame) -> DataFrame:
    """Add rule points, ``suitability_label`` and ``label_name``."""
    scored = grid if "total_points" in grid.columns else with_rule_points(grid)
    return scored.withColumns({"suitability_label": label_from_total(F.col("total_points"))}) \
                 .withColumn("label_name", label_name(F.col("suitability_label")))


def rule_points(grid: DataFrame) -> DataFrame:
    """Per pair: the four point parts and their total."""
    return with_rule_points(grid).select("region_id", "breed_id", *POINT_COLUMNS, "total_points")


def suitability_labels(grid: DataFrame) -> DataFrame:
    """Per pair: label code and name."""
    return with_labels(grid).select("region_id", "breed_id", "suitability_label", "label_name")


def label_distribution(labelled: DataFrame) -> DataFrame:
    """Pairs per label value that occurs."""
    return (labelled.groupBy("suitability_label")
            .agg(F.count(F.lit(1)).alias("n_pairs"))
            .select("suitability_label", label_name(F.col("suitability_label")).alias("label_name"),
                    "n_pairs"))


def _label_counts(label: Column) -> list[Column]:
    return [F.count(F.when(label == 0, 1)).alias("n_not_suitable"),
            F.count(F.when(label == 1, 1)).alias("n_moderately_suitable"),
            F.count(F.when(label == 2, 1)).alias("n_best_fit")]


def region_label_counts(labelled: DataFrame) -> DataFrame:
    """Per region: breeds per label, best total and how many breeds reach it.

    One aggregation: a count per possible total (-1..7) is kept alongside the
    maximum, and the count at the maximum is read from that fixed-size array.
    """
    totals = list(range(-1, 8))
    per_total = [F.count(F.when(F.col("total_points") == t, 1)) for t in totals]
    agg = labelled.groupBy("region_id").agg(
        *_label_counts(F.col("suitability_label")),
        F.max("total_points").alias("best_total"),
        F.array(*per_total).alias("_per_total"))
    return agg.select(
        "region_id", "n_not_suitable", "n_moderately_suitable", "n_best_fit",
        F.col("best_total").cast("int").alias("best_total"),
        F.element_at("_per_total", F.col("best_total") + 2).alias("n_at_best"))


def breed_label_counts(labelled: DataFrame, breeds: DataFrame) -> DataFrame:
    """Per breed: joined regions per label and the share where it is Best fit.

    Every breed is paired with every joined region, so a breed's three counts
    add up to the number of joined regions.
    """
    counts = labelled.groupBy("breed_id").agg(*_label_counts(F.col("suitability_label")))
    out = breeds.select("breed_id", "breed_name").join(counts, "breed_id", "left")
    n = [F.coalesce(F.col(c), F.lit(0)).alias(c)
         for c in ("n_best_fit", "n_moderately_suitable", "n_not_suitable")]
    out = out.select("breed_id", "breed_name", *n)
    regions = F.col("n_best_fit") + F.col("n_moderately_suitable") + F.col("n_not_suitable")
    share = F.when(regions > 0, F.col("n_best_fit") / regions).otherwise(F.lit(0.0))
    return out.withColumn("best_fit_share", share)


def _level_or_other(col: Column) -> Column:
    t = rule_text(col)
    return F.when(t.isin("low", "medium", "high"), t).otherwise(F.lit("other"))


def temperature_band(temperature: Column) -> Column:
    """Hot, cold or mild, as the rule tells them apart; a null temperature is mild."""
    return (F.when(temperature >= HOT_AT, F.lit("hot"))
            .when(temperature <= COLD_AT, F.lit("cold"))
            .otherwise(F.lit("mild")))


def condition_coverage(joined: DataFrame) -> DataFrame:
    """Joined regions per combination of the site conditions the rule tells apart."""
    c = F.col
    keyed = joined.select(temperature_band(c("temperature")).alias("temp_band"), is_wet(c("humidity"), c("rainfall")).alias("wet"),
                          _level_or_other(c("water_availability")).alias("water_level"),
                          _level_or_other(c("disease_risk")).alias("risk_level"))
    return keyed.groupBy("temp_band", "wet", "water_level", "risk_level") \
                .agg(F.count(F.lit(1)).alias("n_regions"))


def trait_coverage(breeds: DataFrame) -> DataFrame:
    """Breeds per combination of the four trait levels the rule tells apart."""
    c = F.col
    keyed = breeds.select(_level_or_other(c("heat_tolerance")).alias("heat_level"),
                          _level_or_other(c("cold_tolerance")).alias("cold_level"),
                          _level_or_other(c("disease_resistance")).alias("resistance_level"),
                          _level_or_other(c("feed_requirement")).alias("feed_level"))
    return keyed.groupBy("heat_level", "cold_level", "resistance_level", "feed_level") \
                .agg(F.count(F.lit(1)).alias("n_breeds"))


def top_per_key(df: DataFrame, key: str, score: str, n: int, tie: str = "breed_id") -> DataFrame:
    """The ``n`` rows with the highest ``score`` per ``key``, ties by smaller ``tie``.

    Adds ``rank`` (1 = best). Spark plans ``row_number() <= n`` as a per-task
    group limit before the shuffle, so at most ``n`` rows per key leave a task.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(tie).asc())
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def rule_recommendations(labelled: DataFrame, n: int = 5) -> DataFrame:
    """Per region, the ``n`` breeds with the most rule points, ties by smaller breed_id."""
    top = top_per_key(labelled, "region_id", "total_points", n)
    return top.select("region_id", "rank", "breed_id", "breed_name", "total_points",
                      "suitability_label")


def label_for(temperature: Column, humidity: Column, rainfall: Column) -> Column:
    """Suitability label from the given climate values and the row's site and trait columns."""
    c = F.col
    total = (temp_points(temperature, c("heat_tolerance"), c("cold_tolerance"))
             + moisture_points(humidity, rainfall, c("disease_resistance"))
             + water_points(c("water_availability"), c("feed_requirement"))
             + disease_points(c("disease_risk"), c("disease_resistance")))
    return label_from_total(total)
