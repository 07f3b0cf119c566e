"""Regions like a request's against all distances, and evaluation on regions kept apart from training."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from herdmatch.operators.candidates import ZONE_MEASURES
from herdmatch.operators.unseen import evaluate_unseen_regions

REGION = "region_id long, " + ", ".join(f"{m} double" for m in ZONE_MEASURES)
REQUEST = "request_id long, valid boolean, " + ", ".join(f"{m} double" for m in ZONE_MEASURES)


def drawn(draw, n):
    """Coarse values, so that many distances tie; the wind never changes."""
    return np.stack([draw.integers(-3, 4, n) * 10.0, draw.integers(0, 5, n) * 20.0, draw.integers(0, 4, n) * 500.0,
                     np.full(n, 7.0), draw.integers(0, 3, n) * 100.0, draw.integers(0, 2, n) / 2], axis=1)


def test_no_region_is_in_training_and_evaluation(spark):
    pairs = spark.createDataFrame([(r, b, (r + b) % 3) for r in range(40) for b in range(3)], "region_id long, breed_id long, suitability_label int")

    def learn(train, test):
        assert train.join(test, "region_id").isEmpty() and train.count() + test.count() == 120
        return test.withColumn("predicted_class", F.lit(0))

    found = {r.fold: r for r in evaluate_unseen_regions(pairs, learn).collect()}
    folds = [int(hashlib.md5(f"42:{r}".encode()).hexdigest()[:8], 16) % 5 for r in range(40)]
    assert {f: (r.n_regions, r.n_pairs) for f, r in found.items()} == {f: (folds.count(f), 3 * folds.count(f)) for f in set(folds)}
    assert all(r.accuracy == pytest.approx(1 / 3) for r in found.values())
    assert evaluate_unseen_regions(pairs.limit(0), learn).count() == 0
