"""Current-state tables: each region's latest climate reading and site record.

Both are one aggregation keyed by ``region_id`` that keeps the maximum of a
struct ordered by recency. Spark aggregates partially before the shuffle, so
a region holding a large share of all readings sends one row per map task,
not all of its readings, to a single reducer. Stored copies of a reading are
identical rows and therefore collapse for free.

Upserts reuse the same aggregation over ``existing current rows UNION new
rows``, which is idempotent and gives the same table as a single run over all
input, so a stopped run can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdmatch.functions.text import nan_to_null

CLIMATE_MEASURES = ["temperature", "humidity", "rainfall", "wind_speed"]
CLIMATE_COLUMNS = ["region_id", "reading_id", "recorded_at", "loaded_at",
                   *CLIMATE_MEASURES, "season_trend"]
SITE_COLUMNS = ["region_id", "soil_type", "altitude", "vegetation_index",
                "disease_risk", "water_availability", "updated_at"]

# Recency order of climate readings: latest recorded_at, then latest
# loaded_at, then largest reading_id.
CLIMATE_ORDER = ["recorded_at", "loaded_at", "reading_id"]


def _latest_per_region(rows: DataFrame, order: list[str], payload: list[str]) -> DataFrame:
    latest = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("latest")
    return rows.groupBy("region_id").agg(latest).select("region_id", "latest.*")


def current_climate(readings: DataFrame) -> DataFrame:
    """Each region's current reading; NaN measures become null, text as stored."""
    payload = CLIMATE_MEASURES + ["season_trend"]
    latest = _latest_per_region(readings, CLIMATE_ORDER, payload)
    return latest.select(
        "region_id", "reading_id", "recorded_at", "loaded_at",
        *[nan_to_null(F.col(c)).alias(c) for c in CLIMATE_MEASURES],
        "season_trend")


def current_sites(site_rows: DataFrame) -> DataFrame:
    """Each region's site record with the latest ``updated_at``; NaN becomes null."""
    payload = ["soil_type", "altitude", "vegetation_index", "disease_risk",
               "water_availability"]
    latest = _latest_per_region(site_rows, ["updated_at"], payload)
    return latest.select(
        "region_id", "soil_type",
        nan_to_null(F.col("altitude")).alias("altitude"),
        nan_to_null(F.col("vegetation_index")).alias("vegetation_index"),
        "disease_risk", "water_availability", "updated_at")


def upsert_climate(existing: DataFrame | None, new_readings: DataFrame) -> DataFrame:
    """Merge new readings into an existing current-climate table.

    A late reading with an older ``recorded_at`` never replaces a newer one,
    re-merging the same readings changes nothing, and merging in steps gives
    the same table as one run over everything.
    """
    fresh = new_readings.select(*CLIMATE_COLUMNS)
    rows = fresh if existing is None else existing.select(*CLIMATE_COLUMNS).unionByName(fresh)
    return current_climate(rows)


def upsert_sites(existing: DataFrame | None, new_versions: DataFrame) -> DataFrame:
    """Merge new site versions into an existing current-site table."""
    fresh = new_versions.select(*SITE_COLUMNS)
    rows = fresh if existing is None else existing.select(*SITE_COLUMNS).unionByName(fresh)
    return current_sites(rows)
