"""Named lookups and small scalar rules shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suitability classes, in class-code order 0, 1, 2.
LABEL_NAMES = ["Not suitable", "Moderately suitable", "Best fit"]

# Probability column of each class, in class-code order.
PROBABILITY_COLUMNS = ["p_not_suitable", "p_moderately_suitable", "p_best_fit"]

# Climate zone names for cluster numbers 0 to 3; the names are nominal.
ZONE_NAMES = ["Dry-Heat Zone", "Humid Tropical", "Cool Highland", "Coastal Wet"]

# Star thresholds on P(best fit): at least 0.90 five stars, 0.75 four,
# 0.60 three, 0.40 two, anything lower one.
STAR_THRESHOLDS = [(0.90, 5), (0.75, 4), (0.60, 3), (0.40, 2)]


def _lookup(names: list[str], code: Column) -> Column:
    pairs = []
    for i, name in enumerate(names):
        pairs += [F.lit(i), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), code)


def label_name(code: Column) -> Column:
    """Display name of a suitability class code; null outside 0..2."""
    return _lookup(LABEL_NAMES, code)


def zone_name(cluster: Column) -> Column:
    """Display name of a climate cluster number; null beyond the named four."""
    return _lookup(ZONE_NAMES, cluster)


def star_count(p_best_fit: Column) -> Column:
    """Number of filled stars (1..5) for an unrounded best-fit probability."""
    expr = F.lit(1)
    for threshold, stars in reversed(STAR_THRESHOLDS):
        expr = F.when(p_best_fit >= F.lit(threshold), F.lit(stars)).otherwise(expr)
    return expr


def star_text(stars: Column) -> Column:
    """Five-character rating: filled stars padded with empty ones."""
    return F.concat(F.repeat(F.lit("★"), stars), F.repeat(F.lit("☆"), 5 - stars))


def argmax3(p0: Column, p1: Column, p2: Column) -> Column:
    """Index of the largest of three values, the smallest index on ties."""
    return (F.when((p0 >= p1) & (p0 >= p2), F.lit(0))
            .when(p1 >= p2, F.lit(1))
            .otherwise(F.lit(2)))
