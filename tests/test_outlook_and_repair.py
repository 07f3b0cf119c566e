"""Projected climate, repaired conditions and star reliability on small rows made here."""

from datetime import datetime

import pytest

from herdmatch.operators import zoning
from herdmatch.operators.candidates import SITE_JOIN_COLUMNS, site_join
from herdmatch.operators.evaluation import confidence_reliability
from herdmatch.operators.repair import repaired_conditions
from herdmatch.operators.snapshots import current_climate, current_sites
from herdmatch.operators.yearly import outlook_recommendations, projected_climate
from herdmatch.sources.tables import BREED_SCHEMA, CLIMATE_SCHEMA, SITE_SCHEMA


def reading(key, region, year, temperature, humidity=50.0, season="Hot", rainfall=900.0):
    at = datetime(year, 6, 1)
    return key, region, at, at, temperature, humidity, rainfall, 1.0, season


def site(region, year, soil="Clay", risk="High"):
    return region, soil, 10.0, 0.5, risk, "High", datetime(year, 1, 1)


READINGS = [reading(1, 1, 2023, 28.0), reading(2, 1, 2024, 30.0), reading(3, 1, 2025, 32.0), reading(4, 1, 2025, -999.0, float("nan"), " WET"),
            reading(5, 2, 2024, 20.0), reading(6, 2, 2025, 30.0), reading(7, 3, 2025, None), reading(8, 4, 2025, 10.0)]


def test_projection_follows_the_years(spark):
    readings = spark.createDataFrame([*READINGS, READINGS[0]], CLIMATE_SCHEMA)
    found = {r.region_id: r for r in projected_climate(readings).collect()}
    assert {i: r.temperature for i, r in found.items()} == {1: pytest.approx(42.0), 2: 25.0, 3: None, 4: 10.0}
    assert projected_climate(readings, 100).where("region_id = 1").first().temperature == 60.0
    breeds = spark.createDataFrame([(1, "warm", "High", "Low", 1.0, 1.0, "Medium", "Low"), (2, "mild", "Medium", "Low", 1.0, 1.0, "Medium", "Low")],
                                   BREED_SCHEMA)
    joined = site_join(current_climate(readings), current_sites(spark.createDataFrame([site(1, 2024)], SITE_SCHEMA)))
    best = outlook_recommendations(readings, joined, breeds).orderBy("rank").collect()
    # At 42 degrees heat tolerance gives 2 points, resistance 1; today's reading is taken as stored, -999.
    assert [tuple(r) for r in best] == [(1, 1, 1, 3, 2, 0), (1, 2, 2, 2, 1, 0)]


def test_bad_values_give_way_to_the_last_good_ones(spark):
    sites = [site(1, 2023, " Sandy", "low"), site(1, 2024, "Peat", "severe"), site(3, 2024), site(9, 2024)]
    found = {r.region_id: r for r in repaired_conditions(
        spark.createDataFrame([*READINGS, READINGS[3]], CLIMATE_SCHEMA), spark.createDataFrame(sites, SITE_SCHEMA)).collect()}
    assert set(found) == {1, 3}
    one = found[1]
    assert (one.temperature, one.humidity, one.season_trend, one.soil_type, one.disease_risk) == (32.0, 50.0, "wet", "sandy", "low")
    assert one.repaired == ["temperature", "humidity", "soil_type", "disease_risk"] and one.missing == []
    assert found[3].missing == ["temperature"] and found[3].repaired == []


def test_repaired_conditions_can_be_zoned(spark):
    readings = spark.createDataFrame(READINGS, CLIMATE_SCHEMA)
    conditions = repaired_conditions(readings, spark.createDataFrame([site(i, 2024) for i in range(1, 5)], SITE_SCHEMA))
    assert {r.region_id for r in zoning.climate_zones(conditions.select(*SITE_JOIN_COLUMNS)).collect()} == {1, 2, 4}


def test_every_number_of_stars_has_a_row(spark):
    scored = spark.createDataFrame([(2, 0.95), (0, 0.9), (1, 0.1)], "suitability_label int, p_best_fit double")
    found = [tuple(r) for r in confidence_reliability(scored).orderBy("stars").collect()]
    assert found == [(1, 1, 0, 0.1, 0.0), *[(s, 0, 0, None, None) for s in (2, 3, 4)], (5, 2, 1, pytest.approx(0.925), 0.5)]
