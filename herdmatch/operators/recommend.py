"""Scoring pairs with the boosted model and ranking breeds per region, lookup or scenario.

Pairs are encoded with the training encoding (a projection) and scored by a
vectorised pandas UDF carrying the trees. Ranking keeps the top ``n`` per key
with ``row_number``; Spark limits each key's rows inside every task before
the shuffle. Lookups reuse one ranking per requested region, so a region
asked for many times is scored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdmatch.functions.labels import PROBABILITY_COLUMNS, argmax3
from herdmatch.operators.boosting import BoostedModel, probability_column
from herdmatch.operators.evaluation import with_stars
from herdmatch.operators.candidates import (BREED_COLUMNS, SITE_JOIN_COLUMNS, ZONE_MEASURES,
                                            clean_breeds, distinct_lookups, join_by_region, pair_with_breeds)
from herdmatch.operators.features import Encoding, part_columns
from herdmatch.operators.rules import top_per_key

# Breeds listed for a lookup that leaves top_n empty.
DEFAULT_TOP_N = 3

RECOMMENDATION_COLUMNS = ["breed_id", "breed_name", *PROBABILITY_COLUMNS, "suitability_score",
                          "predicted_class"]


def scorable_breeds(breeds: DataFrame) -> DataFrame:
    """Catalogue rows whose two yields are present (NaN counts as missing)."""
    return clean_breeds(breeds).where(F.col("milk_yield").isNotNull() & F.col("meat_yield").isNotNull())


def complete_regions(joined: DataFrame) -> DataFrame:
    """Joined regions whose six climate and site measures are all present."""
    cond = F.lit(True)
    for c in ZONE_MEASURES:
        cond = cond & F.col(c).isNotNull()
    return joined.where(cond)


def score(pairs: DataFrame, encoding: Encoding, model: BoostedModel,
          features: str | None = None) -> DataFrame:
    """Add the three class probabilities, ``suitability_score`` and ``predicted_class``.

    Pairs carry the raw grid columns (encoded here) unless ``features`` names
    an existing vector column.
    """
    if features is None:
        pairs = encoding.encode(pairs, "_features")
    probs = probability_column(model, F.col(features or "_features"), encoding.repeating())
    out = pairs.withColumn("_p", probs)
    out = out.withColumns({c: F.col("_p")[i] for i, c in enumerate(PROBABILITY_COLUMNS)})
    p0, p1, p2 = (F.col(c) for c in PROBABILITY_COLUMNS)
    return out.withColumns({"suitability_score": p2, "predicted_class": argmax3(p0, p1, p2)}) \
              .drop("_p", "_features")


def region_rankings(regions: DataFrame, breeds: DataFrame, encoding: Encoding,
                    model: BoostedModel, n: int) -> DataFrame:
    """Top ``n`` scorable breeds per complete region by ``suitability_score``, ties by breed_id."""
    pairs = pair_with_breeds(encoding.with_parts(complete_regions(regions).select(*SITE_JOIN_COLUMNS)),
                             encoding.with_parts(scorable_breeds(breeds)))
    return top_per_key(score(pairs, encoding, model), "region_id", "suitability_score", n) \
        .select("region_id", "rank", *RECOMMENDATION_COLUMNS)


def lookup_rejections(lookups: DataFrame, joined: DataFrame, presence: DataFrame,
                      default_top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Distinct lookups that get no answer, with one reason each.

    Reasons in order: unknown_region, no_site, no_climate (the region is not
    in the join), incomplete_region (a measure is missing), bad_top_n (< 1).
    """
    looked = distinct_lookups(lookups).select("lookup_id", "region_id", "top_n")
    complete = complete_regions(joined).select("region_id", F.lit(True).alias("_complete"))
    flagged = join_by_region(looked, presence.join(complete, "region_id", "left"), "left")
    reason = (F.when(F.col("has_climate").isNull(), F.lit("unknown_region"))
              .when(~F.col("has_site"), F.lit("no_site"))
              .when(~F.col("has_climate"), F.lit("no_climate"))
              .when(F.col("_complete").isNull(), F.lit("incomplete_region"))
              .when(F.coalesce(F.col("top_n"), F.lit(default_top_n)) < 1, F.lit("bad_top_n")))
    return flagged.select("lookup_id", "region_id", "top_n", reason.alias("reason")) \
                  .where(F.col("reason").isNotNull())


def lookup_recommendations(lookups: DataFrame, joined: DataFrame, breeds: DataFrame,
                           encoding: Encoding, model: BoostedModel,
                           default_top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top ``top_n`` breeds for each distinct lookup of a complete joined region.

    Each requested region is scored once and keeps as many breeds as any of its lookups asks for; lookups
    then take their first ``top_n`` ranks.
    """
    looked = distinct_lookups(lookups).select(
        "lookup_id", "region_id", F.coalesce("top_n", F.lit(default_top_n)).alias("_n"))
    looked = looked.where(F.col("_n") >= 1)
    asked = looked.groupBy("region_id").agg(F.max("_n").alias("_most"))
    wanted = joined.join(asked, "region_id", "left_semi")
    n_breeds = scorable_breeds(breeds).count()
    ranked = region_rankings(wanted, breeds, encoding, model, max(1, n_breeds))
    ranked = ranked.join(asked, "region_id").where(F.col("rank") <= F.col("_most")).drop("_most")
    return (join_by_region(looked, ranked)
            .where(F.col("rank") <= F.col("_n"))
            .select("lookup_id", "region_id", "rank", *RECOMMENDATION_COLUMNS))


def scenario_pairs(scenarios: DataFrame, breeds: DataFrame,
                   encoding: Encoding | None = None) -> DataFrame:
    """Valid scenarios' cleaned conditions paired with every scorable breed.

    With ``encoding``, each side is encoded before the pairing, in columns
    that :meth:`Encoding.encode` joins.
    """
    conditions = scenarios.where(F.col("valid")).select("request_id", *SITE_JOIN_COLUMNS[1:])
    breeds = scorable_breeds(breeds)
    if encoding is not None:
        conditions, breeds = encoding.with_parts(conditions), encoding.with_parts(breeds)
    helpers = part_columns(conditions) + part_columns(breeds)
    return pair_with_breeds(conditions, breeds) \
        .select("request_id", *SITE_JOIN_COLUMNS[1:], *BREED_COLUMNS, *helpers)


def scenario_recommendations(validated: DataFrame, breeds: DataFrame, encoding: Encoding,
                             model: BoostedModel, n: int = 5) -> DataFrame:
    """Top ``n`` breeds with star ratings for each valid scenario of a validated table."""
    top = top_per_key(score(scenario_pairs(validated, breeds, encoding), encoding, model), "request_id",
                      "suitability_score", n)
    return with_stars(top).select("request_id", "rank", "breed_id", "breed_name",
                                  *PROBABILITY_COLUMNS, "suitability_score", "rating")
