"""CSV exports, late readings and yearly breed fit, on small rows made up here."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from herdmatch.operators import rules
from herdmatch.operators.arrivals import _out_of_order, late_readings, late_readings_by_region
from herdmatch.operators.yearly import breed_fit_by_year
from herdmatch.plans import jobs, jobs_sql
from herdmatch.sources.exports import import_exports
from herdmatch.sources.tables import BREED_SCHEMA, CLIMATE_SCHEMA
from tests.oracle import assert_same, duck

CLIMATE = 'season_trend,region_id,temperature,humidity,rainfall,wind_speed\n" Hot\n",1,39.5,70.3,200.1,20.4\nn/a,2,,8,9,1\n'
SITES = ("region_id,soil_type,altitude,vegetation_index,disease_risk,water_availability\n"
         '1,"Black, ""wet"" \\",35.7,0.41,High,High\n3,Red,1,0.5,Low,Low\n')
BREEDS = ("breed_id,breed_name,heat_tolerance,cold_tolerance,milk_yield,meat_yield,disease_resistance,feed_requirement\n"
          "100,Sturdy,High,Low,35.6,675.4,High,High\n101,Frail,Low,High,,790.5,Low,\n")


@pytest.fixture()
def exports(scratch):
    paths = []
    for name, text in (("climate", CLIMATE), ("sites", SITES), ("breeds", BREEDS)):
        paths.append(os.path.join(scratch, f"{name}.csv"))
        with open(paths[-1], "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return paths


def test_exports_are_labelled_as_read(spark, exports):
    rows = {r.breed_id: r for r in jobs.labels_from_csv(spark, *exports).collect()}
    assert sorted(rows) == [100, 101] and {r.region_id for r in rows.values()} == {1}
    assert rows[100].season_trend == " Hot\n" and rows[100].soil_type == 'Black, "wet" \\'
    assert rows[100].temperature == 39.5 and rows[101].milk_yield is None and rows[101].feed_requirement is None
    assert rows[100].suitability_label == 2 and rows[101].suitability_label == 0


def test_imported_exports_serve_every_job(spark, exports, scratch):
    import_exports(spark, *exports, f"{scratch}/tables", datetime(2024, 5, 1))
    assert {(r.breed_id, r.suitability_label) for r in jobs.pair_labels(spark, f"{scratch}/tables").collect()} == {
        (100, 2), (101, 0)}


def _reading(key, region, recorded, loaded, temperature=30.0):
    start = datetime(2023, 12, 30)
    return (key, region, start + timedelta(hours=recorded), start + timedelta(hours=loaded), temperature, 50.0, 900.0,
            1.0, "Hot")


def test_late_readings_within_and_across_days(spark):
    rows = [_reading(1, 1, 10, 11), _reading(2, 1, 5, 12), _reading(2, 1, 5, 12),  # a stored copy counts once
            _reading(3, 1, 4, 60), _reading(4, 1, 50, 61),
            _reading(5, 2, 9, 20), _reading(6, 2, 8, 20), _reading(7, 2, 9, 21)]  # equal times are not late
    found = late_readings_by_region(spark.createDataFrame(rows, CLIMATE_SCHEMA)).collect()
    assert {tuple(r) for r in found} == {(1, 2, 31.5, 56.0), (2, 0, None, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_readings_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(jobs.late_arrivals(spark, data_dir), duck(data_dir), jobs_sql.LATE_READINGS_BY_REGION_SQL)
    assert_same(jobs.overtaken_readings(spark, data_dir), duck(data_dir), jobs_sql.LATE_READINGS_SQL)


def test_every_newer_reading_loaded_before_counts_once(spark):
    draw = random.Random(2)
    rows = [_reading(i, draw.randrange(2), draw.randrange(9), draw.randrange(60)) for i in range(150)]
    found = {r.reading_id: r.newer_count for r in late_readings(spark.createDataFrame([*rows, rows[0]], CLIMATE_SCHEMA)).collect()}
    newer = {r[0]: sum(o[1] == r[1] and o[3] < r[3] and o[2] > r[2] for o in rows) for r in rows}
    assert found == {i: n for i, n in newer.items() if n}
    assert late_readings(spark.createDataFrame([], CLIMATE_SCHEMA)).count() == 0


def test_breed_fit_uses_each_years_plausible_means(spark):
    rows = [_reading(1, 1, 0, 1, 40.0), _reading(2, 1, 1, 2, 30.0), _reading(2, 1, 1, 2, 30.0),
            _reading(3, 1, 2, 3, 99.0), _reading(4, 1, 48, 49, 2.0), _reading(5, 7, 0, 1)]
    sites = spark.createDataFrame([(1, "High", "High")], "region_id long, disease_risk string, water_availability string")
    breeds = spark.createDataFrame([(1, "Warm", "High", "Low", 1.0, 1.0, "Medium", "Low"),
                                    (2, "Cold", "Low", "High", 1.0, 1.0, "Medium", "Low")], BREED_SCHEMA)
    found = {(r.year, r.breed_id): r for r in
             breed_fit_by_year(spark.createDataFrame(rows, CLIMATE_SCHEMA), sites, breeds).collect()}
    assert sorted(found) == [(2023, 1), (2023, 2), (2024, 1), (2024, 2)]
    assert {r.n_regions for r in found.values()} == {1}
    for year, temperature in ((2023, 35.0), (2024, 2.0)):
        grid = sites.crossJoin(breeds).withColumns(
            {"temperature": F.lit(temperature), "humidity": F.lit(50.0), "rainfall": F.lit(900.0)})
        for r in rules.with_labels(grid).collect():
            assert found[year, r.breed_id].n_best_fit == int(r.suitability_label == 2)


def test_only_readings_out_of_order_are_compared(spark):
    at = lambda day, hour=0: datetime(2025, 1, 1) + timedelta(days=day, hours=hour)
    # Made up: ten readings in order; the one of day 3 arrives on day 5, after those of days 4 and 5.
    rows = [(i, 1, at(i), at(5, 2) if i == 3 else at(i, 1), 20.0, 50.0, 800.0, 10.0, "Hot") for i in range(10)]
    found = _out_of_order(spark.createDataFrame(rows, CLIMATE_SCHEMA)).collect()
    assert {r.reading_id: (r.late, r.overtook) for r in found} == {3: (True, False), 4: (False, True), 5: (False, True)}
