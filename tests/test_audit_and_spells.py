"""Past advice and temperature spells against plain versions, on rows drawn here at random."""

import os
from datetime import datetime, timedelta
from itertools import groupby

import numpy as np

from herdmatch.operators.audit import past_advice
from herdmatch.operators.candidates import site_join
from herdmatch.operators.rules import rule_points
from herdmatch.operators.snapshots import current_climate, current_sites
from herdmatch.sources.tables import BREED_SCHEMA, CLIMATE_SCHEMA, SCHEMAS, SITE_SCHEMA

START = datetime(2024, 1, 1)
LEVELS = ["Low", "Medium", "High", None, " high"]
TEMPERATURES = [5.0, 15.0, 20.0, 34.9, 35.0, 41.0, 61.0, float("nan"), None]


def drawn_readings(draw, n, regions, days=400):
    """Readings that arrive up to 90 days late; some share their time, and some are sent twice."""
    rows = []
    for i in range(n):
        at = START + timedelta(days=int(draw.integers(days)))
        rows.append((i, int(draw.integers(regions)), at, at + timedelta(hours=int(draw.integers(90 * 24))), TEMPERATURES[draw.integers(9)],
                     float(draw.integers(60, 90)), float(draw.integers(1300, 1700)), 5.0, "Hot"))
    return rows + rows[:: 7]


def test_advice_follows_what_was_known(spark):
    draw = np.random.default_rng(1)
    readings = drawn_readings(draw, 300, 12)
    sites = [(r, "Clay", 1.0, 0.5, LEVELS[draw.integers(5)], LEVELS[draw.integers(5)], START + timedelta(days=int(d)))
             for r in range(2, 14) for d in draw.choice(400, 3, replace=False)]
    breeds = [(b, f"breed {b}", *[LEVELS[draw.integers(5)] for _ in range(2)], 1.0, 1.0, *[LEVELS[draw.integers(5)] for _ in range(2)])
              for b in range(9)]
    lookups = [(i, int(draw.integers(16)), 3, START + timedelta(days=int(draw.integers(-5, 500)))) for i in range(150)]
    # One lookup at the very moment a reading arrives, which then is known.
    lookups += [(900, readings[0][1], None, readings[0][3]), *lookups[:5]]
    tables = {"region_climate": readings, "region_sites": sites, "breed_traits": breeds}
    frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()}
    climate, site_rows, catalogue = frames.values()
    asked = spark.createDataFrame(lookups, "lookup_id long, region_id long, top_n int, requested_at timestamp")
    joined = site_join(current_climate(climate), current_sites(site_rows))
    found = {r.lookup_id: tuple(r)[1:] for r in past_advice(asked, climate, site_rows, catalogue, joined).collect()}

    # Every state that a lookup saw, as a region of its own, labelled by the ordinary jobs.
    expected, then_readings, then_sites = {}, [], []
    for key, region, _, at in set(lookups):
        known = max((r for r in readings if r[1] == region and r[3] <= at), key=lambda r: (r[2], r[3], r[0]), default=None)
        site = max((s for s in sites if s[0] == region and s[6] <= at), key=lambda s: s[6], default=None)
        expected[key] = [region, at, known and known[0], None, None, None]
        if known and site:
            then_readings.append((known[0], key, *known[2:]))
            then_sites.append((key, *site[1:]))

    def points(reading_rows, rows_of_sites):
        grid = site_join(current_climate(spark.createDataFrame(reading_rows, CLIMATE_SCHEMA)), current_sites(spark.createDataFrame(rows_of_sites, SITE_SCHEMA)))
        pairs = rule_points(grid.crossJoin(spark.createDataFrame(breeds, BREED_SCHEMA)))
        return {(r.region_id, r.breed_id): r.total_points for r in pairs.collect()}

    then, now = points(then_readings, then_sites), points(readings, sites)
    label = lambda total: 0 if total <= 1 else 2 if total >= 3 else 1
    for key in {k for k, _ in then}:
        best = min(range(9), key=lambda b: (-then[key, b], b))
        expected[key][3:] = [best, label(then[key, best]), label(now[expected[key][0], best])]
    assert found == {key: tuple(row) for key, row in expected.items()}
    assert len(then_sites) > 40


def plain_spells(readings):
    last = {}
    for r in readings:
        if r[4] is not None and -50 <= r[4] <= 60:
            key = r[1], r[2]
            last[key] = max(last.get(key, (datetime.min,)), (r[3], r[0], r[4]))
    band = lambda t: "hot" if t >= 35 else "cold" if t <= 15 else "mild"
    rows = sorted((region, at, band(kept[2]), kept[2]) for (region, at), kept in last.items())
    out = []
    for (region, name), run in groupby(rows, key=lambda r: (r[0], r[2])):
        run = list(run)
        out.append((region, run[0][1], run[-1][1], name, len(run), max(r[3] for r in run)))
    return out
