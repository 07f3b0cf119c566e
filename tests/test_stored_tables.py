"""Tables that jobs write: current tables grow by files, and failing records are set apart."""

import os

from pyspark.sql import functions as F

from herdmatch.operators import snapshots
from herdmatch.plans import jobs
from herdmatch.sources.tables import SCHEMAS, read_table


def _same(found, expected):
    return sorted(map(str, found.collect())) == sorted(map(str, expected.select(*found.columns).collect()))


def test_current_tables_merge_late_older_versions(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    jobs_of = {"region_climate": (jobs.current_climate_table, snapshots.current_climate, "recorded_at"),
               "region_sites": (jobs.current_site_table, snapshots.current_sites, "updated_at")}
    tables = {name: read_table(spark, data_dir, name) for name in SCHEMAS}
    for name in ("breed_traits", "scenario_requests", "region_lookups"):
        tables[name].write.parquet(os.path.join(scratch, f"{name}.parquet"))
    # The newest versions are stored first; older ones arrive with the second file.
    for step in (F.lit("2025-01-01") <= F.col("at"), F.lit("2025-01-01") > F.col("at")):
        for name, (_, _, at) in jobs_of.items():
            tables[name].withColumn("at", F.col(at)).where(step).drop("at").coalesce(1).write.mode("append").parquet(
                os.path.join(scratch, f"{name}.parquet"))
        for name, (job, current, _) in jobs_of.items():
            rows = read_table(spark, scratch, name)
            assert _same(job(spark, scratch), current(rows)) and _same(job(spark, scratch), current(rows))


def test_failing_records_are_set_apart_whole(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    readings = jobs.climate_checks(spark, data_dir)
    failing = jobs.quarantined(spark, data_dir, "region_climate")
    assert failing.count() == readings.where("NOT valid").count() > 0
    assert set(SCHEMAS["region_climate"].names) < set(failing.columns) and failing.where("size(reasons) = 0").isEmpty()
    assert jobs.quarantined(spark, data_dir, "breed_traits").where("size(bad_traits) = 0").isEmpty()
    assert jobs.quarantined(spark, data_dir, "scenario_requests").count() == jobs.clean_scenarios(spark, data_dir).where("NOT valid").count()
    assert jobs.quarantined(spark, data_dir, "region_sites").count() > 0
