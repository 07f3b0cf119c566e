"""Streams and incremental runs end with the same tables as the batch jobs, across restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from herdmatch.operators import candidates, rules, snapshots
from herdmatch.sources.tables import CLIMATE_SCHEMA, read_table
from herdmatch.streaming.incremental import refresh_from_files, refresh_labels


def _ts(day, hour=0):
    return dt.datetime(2025, 1, 1, hour) + dt.timedelta(days=day)


def _reading(rid, region, rec_day, load_day, temp):
    return (rid, region, _ts(rec_day), _ts(load_day, 1), temp, 50.0, 800.0, 10.0, " Hot ")


def _batch_labels(climate, sites, breeds):
    joined = candidates.site_join(snapshots.current_climate(climate), snapshots.current_sites(sites))
    current = snapshots.current_climate(climate).select("region_id", "reading_id")
    grid = rules.with_labels(candidates.candidate_grid(joined, breeds)).join(current, "region_id")
    return sorted(map(tuple, grid.select("region_id", "breed_id", "reading_id", "suitability_label").collect()))


def test_incremental_labels_follow_growing_inputs(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    climate, sites, breeds = (read_table(spark, data_dir, n) for n in
                              ("region_climate", "region_sites", "breed_traits"))
    cut = "2025-06-01"
    early = (climate.where(F.col("loaded_at") < cut), sites.where(F.col("updated_at") < cut),
             breeds.where(F.col("breed_id") < 150))
    root = os.path.join(scratch, "labels")
    for step in [early, early, (climate, sites, breeds), (climate, sites, breeds)]:
        got = sorted(map(tuple, refresh_labels(spark, *step, root, buckets=4).collect()))
        assert got == _batch_labels(*step)


def _label_files(root):
    """Part files of the stored labels by run."""
    return {d: sorted(os.listdir(os.path.join(root, d, "labels"))) for d in os.listdir(root)
            if os.path.isdir(os.path.join(root, d, "labels"))}


def test_incremental_labels_merge_files_in_any_order(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    climate, sites, breeds = (read_table(spark, data_dir, n) for n in ("region_climate", "region_sites", "breed_traits"))
    source, root = os.path.join(scratch, "readings"), os.path.join(scratch, "labels")
    parts = [climate.where("loaded_at >= '2025-06-01'"), climate.where("loaded_at < '2025-06-01'")]
    so_far = None
    for part in parts:  # the latest readings arrive first
        part.coalesce(1).write.mode("append").parquet(source)
        so_far = part if so_far is None else so_far.unionByName(part)
        got = refresh_from_files(spark, source, sites, breeds, root, buckets=4)
        assert sorted(map(tuple, got.collect())) == _batch_labels(so_far, sites, breeds)


def test_incremental_labels_rewrite_only_changed_buckets(spark, scratch):
    sites = spark.createDataFrame([(i, "Clay", 10.0, 0.5, "High", "Low", _ts(0)) for i in range(40)],
                                  "region_id long, soil_type string, altitude double, vegetation_index double, "
                                  "disease_risk string, water_availability string, updated_at timestamp")
    breeds = spark.createDataFrame([(100 + b, f"b{b}", "High", "Low", 1.0, 2.0, "High", "Low") for b in range(3)],
                                   "breed_id long, breed_name string, heat_tolerance string, cold_tolerance string, milk_yield double, "
                                   "meat_yield double, disease_resistance string, feed_requirement string")
    root = os.path.join(scratch, "labels")

    def readings(rows):
        return spark.createDataFrame(rows, CLIMATE_SCHEMA)

    refresh_labels(spark, readings([_reading(i, i, 1, 1, 20.0) for i in range(40)]), sites, breeds, root, buckets=8)
    assert len(_label_files(root)["batch=0"]) >= 8
    found = refresh_labels(spark, readings([_reading(90, 7, 2, 2, 40.0), _reading(91, 8, 0, 3, 40.0)]), sites, breeds, root, buckets=8)
    # Region 7 has a new reading; that of region 8 is older than its current one.
    assert len([f for f in _label_files(root)["batch=1"] if f.startswith("bucket=")]) == 1
    assert found.count() == 120 and {r.reading_id for r in found.where("region_id IN (7, 8)").collect()} == {90, 8}
    # Regions without a site leave, and a changed breed is relabelled everywhere.
    few = sites.where("region_id < 3")
    other = breeds.withColumn("heat_tolerance", F.when(F.col("breed_id") == 100, "Low").otherwise(F.col("heat_tolerance")))
    final = refresh_labels(spark, readings([]), few, other.where("breed_id < 102"), root, buckets=8)
    assert sorted((r.region_id, r.breed_id) for r in final.collect()) == [(r, b) for r in range(3) for b in (100, 101)]
