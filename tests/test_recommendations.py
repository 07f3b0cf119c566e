"""Answers to lookups and what-if requests with a small model trained here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from herdmatch.operators import boosting, recommend
from herdmatch.operators.candidates import join_by_region
from herdmatch.operators.features import Encoding
from herdmatch.sources.tables import BREED_SCHEMA, LOOKUP_SCHEMA

ENCODING = Encoding([("temperature", 20.0, 10.0), ("milk_yield", 5.0, 2.0)], [("heat_tolerance", ["high", "low"])])
REGIONS = ("region_id long, temperature double, humidity double, rainfall double, wind_speed double, season_trend string, "
           "soil_type string, altitude double, vegetation_index double, disease_risk string, water_availability string")


@pytest.fixture(scope="module")
def inputs(spark):
    draw = np.random.default_rng(1)
    x = np.column_stack([draw.normal(size=(400, 2)), np.eye(2)[draw.integers(0, 2, 400)]])
    y = np.where((x[:, 0] > 0) == (x[:, 2] == 1), 2, 0)
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(y, x))]
    model = boosting.fit(spark.createDataFrame(rows, "row_key long, label int, features array<double>"),
                         boosting.BoostParams(rounds=10, depth=3, rate=0.3))
    regions = spark.createDataFrame([(r, t, 50.0, 900.0, 5.0, "Hot", "Clay", 10.0, 0.5, "Low", "High")
                                     for r, t in ((1, 40.0), (2, 0.0), (3, None))], REGIONS)
    breeds = spark.createDataFrame([(100 + i, f"b{i}", " High" if i % 2 else "LOW", "Low", float(i), 1.0, "Low", "Low") for i in range(6)]
                                   + [(200, "no yield", "High", "Low", None, 1.0, "Low", "Low")], BREED_SCHEMA)
    return regions, breeds, model


def lookups(spark, rows):
    return spark.createDataFrame(rows, "lookup_id long, region_id long, top_n int").withColumn(
        "requested_at", F.current_timestamp()).select(*LOOKUP_SCHEMA.names)


def test_lookups_get_as_many_breeds_as_they_ask_for(spark, inputs):
    regions, breeds, model = inputs
    asked = lookups(spark, [(1, 1, None), (2, 1, 2), (2, 1, 2), (3, 2, 100), (4, 1, 0), (5, 1, -1), (6, 3, 5), (7, 9, 5)])
    rows = recommend.lookup_recommendations(asked, regions, breeds, ENCODING, model).collect()
    ranks = {i: sorted(r.rank for r in rows if r.lookup_id == i) for i in range(1, 8)}
    assert ranks == {1: [1, 2, 3], 2: [1, 2], 3: [1, 2, 3, 4, 5, 6], 4: [], 5: [], 6: [], 7: []}
    # Hot regions get breeds that tolerate heat, cold ones the others.
    assert {r.breed_id % 2 for r in rows if r.region_id == 1} == {1}
    assert {r.breed_id % 2 for r in rows if r.region_id == 2 and r.rank <= 3} == {0}
    presence = regions.select("region_id", F.lit(True).alias("has_climate"), F.lit(True).alias("has_site"))
    refused = {r.lookup_id: r.reason for r in recommend.lookup_rejections(asked, regions, presence).collect()}
    assert refused == {4: "bad_top_n", 5: "bad_top_n", 6: "incomplete_region", 7: "unknown_region"}


def test_scenario_like_a_stored_region_ranks_alike(spark, inputs):
    regions, breeds, model = inputs
    typed = regions.withColumnsRenamed({"region_id": "request_id"}).withColumns(
        {"region_id": F.lit(None).cast("long"), "valid": F.col("temperature").isNotNull()})
    found = recommend.scenario_recommendations(typed, breeds, ENCODING, model, n=3)
    stored = recommend.region_rankings(regions, breeds, ENCODING, model, 3)
    columns = ["rank", "breed_id", "p_best_fit"]
    assert sorted(map(tuple, found.select("request_id", *columns).collect())) == sorted(
        map(tuple, stored.select("region_id", *columns).collect()))


def test_a_region_that_many_ask_for_is_joined_in_several_tasks(spark):
    asked = spark.range(2000).select(F.col("id").alias("lookup_id"), F.when(F.col("id") < 1900, 500).otherwise(F.col("id")).alias("region_id"))
    regions = spark.range(1950).select(F.col("id").alias("region_id"), F.lit("x").alias("soil"))
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in plain}
    try:
        for key, value in plain.items():
            spark.conf.set(key, value)
        joined = join_by_region(asked, regions).withColumn("task", F.spark_partition_id())
        tasks = joined.where("region_id = 500").groupBy("task").count().count()
        assert joined.count() == 1950 and tasks > 4
        assert join_by_region(asked, regions, "left").where("soil IS NULL").count() == 50
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
