"""Drift of what-if requests against a plain computation, on small rows made up here."""

import math
import os
from collections import defaultdict
from datetime import date, datetime, timezone

import pytest

from herdmatch.operators.candidates import ZONE_MEASURES
from herdmatch.operators.drift import monthly_drift
from herdmatch.plans import jobs

SCHEMA = ", ".join(f"{m} double" for m in ZONE_MEASURES)


def _expected(typed, stored):
    cuts = [min(v for v in stored if 10 * sum(x <= v for x in stored) >= k * len(stored)) for k in range(1, 10)]

    def shares(values):
        bins = [sum(c < v for c in cuts) for v in values]
        return [max(bins.count(b) / len(values), 0.0001) for b in range(10)]

    return sum((p - q) * math.log(p / q) for p, q in zip(shares(typed), shares(stored)))


def test_drift_matches_plain_computation(spark):
    regions = [tuple(float((i * (7 + m)) % (3 + 20 * m)) for m in range(6)) for i in range(97)]  # many ties
    times = [datetime(2024, 1, 31, 23, 59, tzinfo=timezone.utc), datetime(2024, 2, 1, tzinfo=timezone.utc), None]
    requests = [(times[i % 3], *(float((i * i + m) % 50) for m in range(6))) for i in range(60)]
    found = {(r.month, r.measure): r for r in monthly_drift(
        spark.createDataFrame(requests, "submitted_at timestamp, " + SCHEMA),
        spark.createDataFrame(regions, SCHEMA)).collect()}
    assert len(found) == 12
    for i, month in enumerate([date(2024, 1, 1), date(2024, 2, 1)]):
        for m, measure in enumerate(ZONE_MEASURES):
            row = found[month, measure]
            assert row.n_requests == 20
            assert row.drift == pytest.approx(_expected([r[m + 1] for r in requests[i::3]], [r[m] for r in regions]))


def test_drift_is_zero_for_the_regions_themselves(spark):
    rows = [(datetime(2024, 5, 2), *[float(i)] * 6) for i in range(30)]
    typed = spark.createDataFrame(rows, "submitted_at timestamp, " + SCHEMA)
    assert {r.drift for r in monthly_drift(typed, typed).collect()} == {0.0}
    assert monthly_drift(typed.limit(0), typed).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_valid_request_counts_once_per_measure(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    valid = jobs.clean_scenarios(spark, data_dir).where("valid").count()
    totals = defaultdict(int)
    for r in jobs.scenario_drift(spark, data_dir).collect():
        totals[r.measure] += r.n_requests
        assert r.drift >= 0
    assert dict(totals) == dict.fromkeys(ZONE_MEASURES, valid)
