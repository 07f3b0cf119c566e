"""The boosted trainer, SMOTE and k-means zoning on small inputs built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from herdmatch.operators import boosting, oversampling, zoning


def _blobs(n=600, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.uniform(-3, 3, size=(n, 4))
    # The label follows threshold rules like the suitability rule does.
    y = np.where(x[:, 0] >= 1.0, 2, np.where(x[:, 1] <= -0.5, 0, 1))
    return [(int(i), int(y[i]), [float(v) for v in x[i]]) for i in range(n)]


def test_boosting_learns_rules_and_ignores_partitioning(spark):
    rows = spark.createDataFrame(_blobs(), "row_key bigint, label int, features array<double>")
    params = boosting.BoostParams(rounds=30, depth=3, rate=0.3, max_bins=32)
    one = boosting.fit(rows.repartition(1), params)
    three = boosting.fit(rows.repartition(3), params)
    assert np.array_equal(one.feature, three.feature)
    assert np.allclose(one.value, three.value, rtol=1e-9, atol=1e-12)
    assert one.loss_curve[-1] < one.loss_curve[0]
    x = np.array([r[2] for r in _blobs()])
    y = np.array([r[1] for r in _blobs()])
    p = one.probabilities(x)
    assert np.allclose(p.sum(axis=1), 1.0, atol=1e-9)
    assert (p.argmax(axis=1) == y).mean() > 0.95
    back = boosting.BoostedModel.from_frame(one.to_frame(spark))
    assert np.array_equal(back.probabilities(x), p)


def test_scores_are_those_of_walking_each_tree(spark):
    x = np.array([r[2] for r in _blobs()])
    x = np.hstack([x, (x[:, :2] > 0).astype(float)])
    y = np.array([r[1] for r in _blobs()])
    model = boosting.train(x, y, boosting.BoostParams(rounds=20, depth=5))
    x[::7, 1] = np.nan
    walked = model._walked(x)
    assert np.array_equal(model.margins(x), walked)
    assert np.array_equal(model.margins(x, [[0, 1], [4, 5]]), walked)
    assert np.array_equal(model.margins(x[:1]), walked[:1])


def test_known_number_of_rows_changes_no_choice(spark):
    rows = spark.createDataFrame(_blobs(3000), "row_key bigint, label int, features array<double>").repartition(6)
    params = boosting.BoostParams(rounds=2, depth=2, max_rows=200)
    every = boosting.fit(rows, params)
    for n_rows in (3000, 10 ** 9):  # the second leaves too few rows at first
        known = boosting.fit(rows, params, n_rows)
        assert np.array_equal(known.feature, every.feature) and known.loss_curve == every.loss_curve


def test_smote_balances_with_points_between_same_label_rows(spark):
    rows = [(i, 1, 0 if i < 40 else 1, [float(i % 7), float(i // 7)]) for i in range(100)]
    train = spark.createDataFrame(rows, "region_id bigint, breed_id bigint, suitability_label int, features array<double>")
    out = oversampling.smote_balance(train, block_size=16)
    counts = {r[0]: r[1] for r in out.groupBy("suitability_label").count().collect()}
    assert counts == {0: 60, 1: 60}
    synth = out.where(F.col("source") == "synthetic").collect()
    assert len(synth) == 20 and all(r.region_id is None for r in synth)
    pts = np.array([r[3] for r in rows if r[2] == 0])
    for r in synth:
        assert r.suitability_label == 0
        assert (np.array(r.features) >= pts.min(axis=0) - 1e-9).all()
        assert (np.array(r.features) <= pts.max(axis=0) + 1e-9).all()
    assert oversampling.smote_balance(train, enabled=False).count() == 100


def test_a_rare_label_grows_in_several_tasks(spark):
    rows = [(i, 1, int(i < 10), [float(i), 1.0]) for i in range(3010)]
    train = spark.createDataFrame(rows, "region_id bigint, breed_id bigint, suitability_label int, features array<double>")
    made = oversampling.smote_balance(train, chunk_size=250).where("source = 'synthetic'").withColumn("part", F.spark_partition_id())
    found = made.groupBy("part").count().collect()
    assert sum(r["count"] for r in found) == 2990 and len(found) > 2
    assert made.select("features").distinct().count() > 2900


def test_neighbours_of_chosen_rows_equal_a_full_sort():
    x = np.random.default_rng(3).integers(0, 4, (300, 3)).astype(float)  # many ties
    chosen = np.array([0, 7, 299])
    gaps = ((x[chosen, None] - x) ** 2).sum(axis=2)
    gaps[np.arange(3), chosen] = np.inf
    assert (oversampling.nearest_in_block(x, 5, chosen) == np.argsort(gaps, axis=1, kind="stable")[:, :5]).all()


def test_vectors_may_join_once_rows_are_in_blocks(spark):
    rows = [(i, i % 3, 0 if i < 30 else 1, [float(i), float(i * i % 17)]) for i in range(100)]
    train = spark.createDataFrame(rows, "region_id bigint, breed_id bigint, suitability_label int, features array<double>")
    vectors = train.select("region_id", "features")
    late = oversampling.smote_balance(train.drop("features"), block_size=16, encode=lambda df: df.join(vectors, "region_id"))
    assert sorted(map(str, late.collect())) == sorted(map(str, oversampling.smote_balance(train, block_size=16).collect()))


def test_smote_refuses_a_single_row_label(spark):
    rows = [(i, 1, 0 if i else 1, [float(i)]) for i in range(5)]
    train = spark.createDataFrame(rows, "region_id bigint, breed_id bigint, suitability_label int, features array<double>")
    with pytest.raises(ValueError):
        oversampling.smote_balance(train)


def test_zoning_recovers_separated_blobs(spark):
    rng = np.random.default_rng(7)
    centres = [(40, 20, 200, 10, 100, 0.2), (25, 90, 3000, 5, 50, 0.9),
               (5, 40, 600, 30, 3000, 0.4), (18, 85, 2500, 40, 10, 0.7)]
    rows = []
    for b, c in enumerate(centres):
        for i in range(30):
            vals = [float(v * (1 + 0.01 * rng.standard_normal())) for v in c]
            rows.append((1000 * (b + 1) + i, *vals[:4], "Hot", "Clay", *vals[4:], "High", "Low"))
    # A region with a missing measure gets no zone.
    rows.append((9999, None, 50.0, 500.0, 5.0, "Hot", "Clay", 10.0, 0.5, "High", "Low"))
    schema = ("region_id bigint, temperature double, humidity double, rainfall double, wind_speed double, "
              "season_trend string, soil_type string, altitude double, vegetation_index double, "
              "disease_risk string, water_availability string")
    joined = spark.createDataFrame(rows, schema)
    zones = {r.region_id: r.climate_cluster for r in zoning.climate_zones(joined).collect()}
    assert 9999 not in zones
    assert [r.region_id for r in zoning.unzoned_regions(joined).collect()] == [9999]
    for b in range(4):
        assert {zones[1000 * (b + 1) + i] for i in range(30)} == {b}


def _regions(spark, measures):
    rows = [(i, *map(float, m[:4]), "Hot", "Clay", *map(float, m[4:]), "High", "Low") for i, m in enumerate(measures)]
    return spark.createDataFrame(rows, "region_id bigint, temperature double, humidity double, rainfall double, wind_speed double, "
                                 "season_trend string, soil_type string, altitude double, vegetation_index double, "
                                 "disease_risk string, water_availability string")


def test_zones_do_not_depend_on_partitioning_and_are_settled(spark):
    draw = np.random.default_rng(11)
    joined = _regions(spark, draw.uniform(0, 1, (700, 6)))
    found = [dict(map(tuple, zoning.climate_zones(joined.repartition(n), sample=200).select("region_id", "climate_cluster").collect()))
             for n in (1, 5)]
    assert found[0] == found[1] and set(found[0].values()) == {0, 1, 2, 3}
    z = zoning.zone_features(joined).toPandas().sort_values("region_id").to_numpy()[:, 1:]
    place = np.array([found[0][i] for i in range(700)])
    means = np.array([z[place == c].mean(axis=0) for c in range(4)])
    assert (((z[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) == place).all()
    assert [np.flatnonzero(place == c)[0] for c in range(4)] == sorted(np.flatnonzero(place == c)[0] for c in range(4))


def test_few_distinct_regions_give_few_zones(spark):
    zones = zoning.climate_zones(_regions(spark, [[1] * 6, [2] * 6] * 5)).collect()
    assert {r.climate_cluster for r in zones} == {0, 1}
    assert zoning.climate_zones(_regions(spark, [[1] * 6]).limit(0)).count() == 0
