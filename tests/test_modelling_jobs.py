"""Split, encoding and stand-in metric jobs agree with their reference SQL."""

import os

import pytest
from pyspark.sql import functions as F

from herdmatch.plans import modelling, modelling_sql
from tests.oracle import assert_same, duck

CASES = [
    (modelling.train_test_split, modelling_sql.STRATIFIED_SPLIT_SQL),
    (modelling.split_counts, modelling_sql.SPLIT_SUMMARY_SQL),
    (modelling.numeric_scaling, modelling_sql.SCALING_STATS_SQL),
    (modelling.one_hot_levels, modelling_sql.CATEGORY_LEVELS_SQL),
    (modelling.pair_vectors, modelling_sql.FEATURE_MATRIX_SQL),
    (modelling.standin_predictions, modelling_sql.PREDICTED_CLASS_SQL),
    (modelling.standin_top_breeds, modelling_sql.TOP_BREEDS_SQL),
    (modelling.standin_star_ratings, modelling_sql.STAR_RATINGS_SQL),
    (modelling.standin_confusion, modelling_sql.CONFUSION_MATRIX_SQL),
    (modelling.standin_macro_metrics, modelling_sql.MACRO_METRICS_SQL),
    (modelling.standin_report, modelling_sql.CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_encoded_regions_are_not_sent_to_every_task(spark, data_root):
    # A new selection has one plan only, also when the vectors were read before.
    vectors = modelling.pair_vectors(spark, os.path.join(data_root, "sf0.001")).select("*")
    plan = vectors._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [region_id" in plan and plan.count("BroadcastHashJoin") <= 1


def test_feature_roles(spark, data_root):
    roles = {r.column_name: (r.role, r.ordinal) for r in
             modelling.model_feature_roles(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert roles["region_id"] == ("excluded", None)
    assert roles["suitability_label"] == ("excluded", None)
    assert roles["breed_name"] == ("excluded", None)
    assert roles["meat_yield"] == ("numeric", 7)
    assert roles["feed_requirement"] == ("categorical", 7)
    assert len(roles) == 20


def test_quotas_largest_remainder():
    from herdmatch.operators.sampling import largest_remainder_quotas
    # 10 rows, 3 test rows: 5/3/2 -> 1.5/0.9/0.6 -> floors 1/0/0, remainders give 1 each to 1 and 2.
    assert largest_remainder_quotas({0: 5, 1: 3, 2: 2}, 0.3) == {0: 1, 1: 1, 2: 1}
    assert sum(largest_remainder_quotas({0: 7, 1: 1}, 0.3).values()) == 3


def test_summary_labels_only_pairs_that_were_left_out(spark):
    from herdmatch.operators.sampling import NUMERIC_FEATURES, split_summary
    rows = spark.range(5).select(*[F.when(F.col("id") > 1, 1.0).alias(c) for c in NUMERIC_FEATURES])
    again = F.when(F.col("altitude").isNotNull(), F.raise_error(F.lit("labelled again")).cast("int")).otherwise(0)
    split = spark.createDataFrame([(1, True), (1, False), (0, False)], "suitability_label int, in_test boolean")
    found = split_summary(rows.withColumn("suitability_label", again), split).collect()
    assert sorted(tuple(r) for r in found) == [(0, 3, 2, 0, 1), (1, 2, 0, 1, 1)]


def test_split_ends_inside_a_bucket_or_takes_a_class_whole(spark):
    from herdmatch.operators.sampling import first_k_per_class
    rows = [(c, f"{i // 4:04x}{i:04x}", i) for c in range(4) for i in range(20)]
    df = spark.createDataFrame(rows, "c int, h string, i int")
    taken = {(r.c, r.i) for r in first_k_per_class(df, "c", "h", ["i"], {0: 7, 1: 20, 2: 8}, "taken").where("taken").collect()}
    assert taken == {(c, i) for c, n in ((0, 7), (1, 20), (2, 8)) for i in range(n)}
