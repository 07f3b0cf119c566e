"""Climate zoning: standardise six measures per region and group regions with k-means.

Ten seeded starts each settle on a bounded sample of regions, one task a start. One aggregation over all regions finds
the start with the lowest cost. Lloyd passes over all regions then make it exact: every region sits in the cluster whose mean is
nearest (ties to the smaller number), and every centre is the mean of its regions. Clusters are numbered by their
smallest region_id, so the zones depend on the data and the seed alone. Only statistics and centres reach the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdmatch.functions.labels import zone_name
from herdmatch.operators.candidates import ZONE_MEASURES
from herdmatch.operators.recommend import complete_regions

Z_COLUMNS = [f"z_{m}" for m in ZONE_MEASURES]


def zone_features(joined: DataFrame) -> DataFrame:
    """Standardised measures of every complete region (population deviation; 0 when it is 0)."""
    regions = complete_regions(joined)
    aggs = []
    for m in ZONE_MEASURES:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_pop(m).alias(f"{m}_std")]
    stats = regions.agg(*aggs).first()
    cols = []
    for m in ZONE_MEASURES:
        mean, std = stats[f"{m}_mean"], stats[f"{m}_std"]
        if mean is None or not std:
            cols.append(F.lit(0.0).alias(f"z_{m}"))
        else:
            cols.append(((F.col(m) - F.lit(mean)) / F.lit(std)).alias(f"z_{m}"))
    return regions.select("region_id", *cols)


def unzoned_regions(joined: DataFrame) -> DataFrame:
    """Joined regions left without a zone because a measure is missing."""
    return joined.join(complete_regions(joined), "region_id", "left_anti").select("region_id")


def _distances(centres: list[list[float]]) -> list[Column]:
    """Squared distance of a region to each centre."""
    return [sum((F.col(z) - F.lit(float(c[i]))) ** 2 for i, z in enumerate(Z_COLUMNS)) for c in centres]


def _nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre, the smaller index on ties."""
    gaps = F.array(*_distances(centres))
    return (F.array_position(gaps, F.array_min(gaps)) - 1).cast("int")


def settled_centres(x: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Centres of ``k`` clusters of ``x``: k-means++ seeds, then Lloyd steps until no row changes cluster."""
    draw = np.random.default_rng(seed)
    centres = x[[draw.integers(len(x))]]
    while len(centres) < k:
        gaps = ((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        weights = gaps / gaps.sum() if gaps.sum() else None
        centres = np.vstack([centres, x[draw.choice(len(x), p=weights)]])
    place = None
    while True:
        new = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        if place is not None and (new == place).all():
            return centres
        place = new
        centres = np.array([x[place == c].mean(axis=0) if (place == c).any() else centres[c] for c in range(k)])


def _best_start(z: DataFrame, k: int, starts: int, seed: int, sample: int) -> list[list[float]]:
    """The centres, settled on ``sample`` regions, that lie nearest to all regions."""
    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        x = rows.sort_values("region_id")[Z_COLUMNS].to_numpy()
        return pd.DataFrame({"start": [key[0]], "centres": [settled_centres(x, k, seed + key[0]).tolist()]})

    chosen = z.orderBy(F.xxhash64("region_id", F.lit(seed)), "region_id").limit(sample)
    each = chosen.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(starts - 1))))
    found = [r.centres for r in each.groupBy("start").applyInPandas(settle, "start int, centres array<array<double>>")
             .orderBy("start").collect()]
    if not found:
        return []
    costs = z.agg(*[F.sum(F.least(*_distances(c))).alias(f"c{i}") for i, c in enumerate(found)]).first()
    return found[int(np.argmin(costs))]


def _refine(z: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """Lloyd passes until no region changes cluster; clusters are numbered by their smallest region.

    An empty cluster starts again at the region farthest from its centre. It stays empty if every region lies on a
    centre, so fewer distinct regions than clusters give fewer zones.
    """
    before = None
    while True:
        here = _nearest(centres)
        moved = F.lit(True) if before is None else here != _nearest(before)
        gap = F.least(*_distances(centres))
        stats = (z.withColumns({"_c": here, "_moved": moved, "_gap": gap}).groupBy("_c")
                 .agg(F.min("region_id").alias("first"), F.max("_moved").alias("moved"), F.array(*[F.avg(c) for c in Z_COLUMNS]).alias("mean"),
                      F.max(F.struct("_gap", "region_id", F.array(*Z_COLUMNS).alias("at"))).alias("far"))
                 .orderBy("first").collect())
        far = max(r.far for r in stats)
        if len(stats) < len(centres) and far["_gap"] > 0:
            lost = len(centres) - len(stats)
            before, centres = None, [r["mean"] for r in stats] + [list(far["at"])] + [centres[0]] * (lost - 1)
        elif not any(r.moved for r in stats):
            return centres
        else:
            before, centres = [centres[r["_c"]] for r in stats], [r["mean"] for r in stats]


def climate_zones(joined: DataFrame, k: int = 4, starts: int = 10, seed: int = 42, sample: int = 20_000) -> DataFrame:
    """``region_id, climate_cluster, climate_profile`` for every complete region.

    The ``starts`` settle on at most ``sample`` regions, those with the smallest hash of their id.
    """
    z = zone_features(joined).persist()
    start = _best_start(z, k, starts, seed, sample)
    if not start:
        return z.select("region_id", F.lit(0).alias("climate_cluster"), F.lit("").alias("climate_profile"))
    zones = z.withColumn("climate_cluster", _nearest(_refine(z, start)))
    return zones.select("region_id", "climate_cluster", zone_name(F.col("climate_cluster")).alias("climate_profile"))


def zone_centroids(zones: DataFrame, z: DataFrame, joined: DataFrame) -> DataFrame:
    """Size, mean standardised vector and mean original measures of each zone."""
    rows = zones.join(z, "region_id").join(joined.select("region_id", *ZONE_MEASURES), "region_id")
    return (rows.groupBy("climate_cluster", "climate_profile")
            .agg(F.count(F.lit(1)).alias("n_regions"),
                 F.array(*[F.avg(c) for c in Z_COLUMNS]).alias("centroid"),
                 *[F.avg(m).alias(f"mean_{m}") for m in ZONE_MEASURES]))


def zone_breed_fit(zones: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per zone and breed: zone regions, regions where the breed is Best fit, and the share."""
    rows = zones.join(labelled.select("region_id", "breed_id", "suitability_label"), "region_id")
    return (rows.groupBy("climate_profile", "breed_id")
            .agg(F.count(F.lit(1)).alias("n_regions"),
                 F.count(F.when(F.col("suitability_label") == 2, 1)).alias("n_best_fit"))
            .withColumn("best_fit_share", F.col("n_best_fit") / F.col("n_regions")))
