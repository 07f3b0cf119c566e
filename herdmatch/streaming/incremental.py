"""Keep a stored labelled grid current as readings, site versions and breeds arrive.

Each run merges new readings into the current climate table and compares
regions and breeds with those that the stored labels were computed from:

* Regions whose current reading or site version changed, and breeds that are
  new or whose traits changed, are relabelled; every other pair keeps its
  stored label.
* Pairs of regions that left the join, or of breeds that left the catalogue,
  are deleted.

Both tables lie in buckets of regions, and a run writes only the buckets in
which something changed, beside the list of joined regions. Input files are told apart by path, size and time,
so a file that arrives late is merged whatever its readings' dates.

A run writes below ``<root>/batch=<run>`` and then appends ``run`` to the
commit log, so a run stopped midway leaves no committed trace and the next
run starts again from the last committed state. Re-running with no new input
produces the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from herdmatch.operators import candidates, rules, snapshots
from herdmatch.sources.tables import CLIMATE_SCHEMA
from herdmatch.streaming import versioned

_TRAITS = ["breed_name", "heat_tolerance", "cold_tolerance", "milk_yield", "meat_yield",
           "disease_resistance", "feed_requirement"]
LABEL_COLUMNS = ["region_id", "breed_id", "reading_id", "suitability_label"]
CLIMATE = ("region_id long, reading_id long, recorded_at timestamp, loaded_at timestamp, temperature double, "
           "humidity double, rainfall double, wind_speed double, season_trend string")
LABELS = "region_id long, breed_id long, reading_id long, suitability_label int, updated_at timestamp"
BREEDS = "breed_id long, breed_hash long"


def _state(spark: SparkSession, root: str, run: int, part: str, schema: str | StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(versioned.batch_path(root, run), part))


def refresh_labels(spark: SparkSession, readings: DataFrame, site_rows: DataFrame, breeds: DataFrame, root: str,
                   files: list[tuple[str, int, int]] | None = None, buckets: int = 64) -> DataFrame:
    """Bring the stored labelled grid under ``root`` up to date; return it.

    ``readings`` hold at least those that no earlier run has merged; merging one again changes nothing. ``files`` are noted as merged with
    the run. ``buckets`` must not change between runs; choose it so that a bucket of the grid fits a task.
    """
    runs = versioned.committed_batches(spark, root)
    last, run = (runs[-1], runs[-1] + 1) if runs else (None, 0)

    def bucket(key: str = "region_id"):
        return versioned.bucket_of(F.col(key), buckets)

    def touched(regions: DataFrame) -> list[int]:
        return [r[0] for r in regions.select(bucket()).distinct().collect()]

    arrived = touched(readings)
    stored = None if last is None else versioned.read_buckets(spark, root, last, "climate", CLIMATE, arrived)
    versioned.write_buckets(snapshots.upsert_climate(stored, readings), root, run, "climate", "region_id", buckets, arrived, last)

    climate_now = versioned.read_buckets(spark, root, run, "climate", CLIMATE)
    sites_now = snapshots.current_sites(site_rows)
    joined = candidates.site_join(climate_now, sites_now) \
        .join(climate_now.select("region_id", "reading_id"), "region_id") \
        .join(sites_now.select("region_id", "updated_at"), "region_id")
    base = versioned.batch_path(root, run)
    joined.write.mode("overwrite").parquet(os.path.join(base, "regions"))
    joined = _state(spark, root, run, "regions", joined.schema)
    breeds_now = candidates.clean_breeds(breeds)
    hashes = breeds_now.select("breed_id", F.xxhash64(*_TRAITS).alias("breed_hash"))

    if last is None:
        labels, changed = candidates.pair_with_breeds(joined, breeds_now), list(range(buckets))
        labels = rules.with_labels(labels).select(*LABEL_COLUMNS, "updated_at")
    else:
        versions = ["region_id", "reading_id", "updated_at"]
        regions_known = _state(spark, root, last, "regions", joined.schema).select(*versions)
        new_regions = joined.join(regions_known, versions, "left_anti")
        gone = regions_known.join(joined.select("region_id"), "region_id", "left_anti")
        breeds_known = _state(spark, root, last, "breeds", BREEDS)
        new_breeds = breeds_now.join(hashes.join(breeds_known, ["breed_id", "breed_hash"], "left_anti").select("breed_id"), "breed_id", "left_semi")
        lost_breeds = breeds_known.join(hashes, ["breed_id", "breed_hash"], "left_anti").select("breed_id")
        if new_breeds.isEmpty() and lost_breeds.isEmpty():
            changed = touched(new_regions.select("region_id").union(gone.select("region_id")))
        else:
            changed = list(range(buckets))
        same_regions = joined.join(regions_known, versions, "left_semi")
        relabel = candidates.pair_with_breeds(new_regions, breeds_now).unionByName(
            candidates.pair_with_breeds(same_regions, new_breeds))
        keep = (versioned.read_buckets(spark, root, last, "labels", LABELS, changed)
                .join(same_regions.select("region_id"), "region_id", "left_semi")
                .join(new_breeds.select("breed_id").union(lost_breeds), "breed_id", "left_anti"))
        labels = keep.unionByName(rules.with_labels(relabel).select(*LABEL_COLUMNS, "updated_at"))
    versioned.write_buckets(labels, root, run, "labels", "region_id", buckets, changed, last)

    hashes.write.mode("overwrite").parquet(os.path.join(base, "breeds"))
    versioned.commit(spark, root, run, files or [])
    return versioned.read_buckets(spark, root, run, "labels", LABELS).select(*LABEL_COLUMNS)


def refresh_from_files(spark: SparkSession, climate_path: str, site_rows: DataFrame, breeds: DataFrame, root: str,
                       buckets: int = 64) -> DataFrame:
    """:func:`refresh_labels` with the readings of those files at ``climate_path`` that no earlier run has merged."""
    files, readings = versioned.unmerged(spark, root, climate_path, CLIMATE_SCHEMA)
    return refresh_labels(spark, readings, site_rows, breeds, root, files, buckets)
