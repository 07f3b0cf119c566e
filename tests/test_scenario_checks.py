"""Checks of typed what-if conditions."""

import datetime as dt

from herdmatch.functions.text import NUMBER_PATTERN
from herdmatch.operators.validation import scenario_validation
from herdmatch.sources.tables import SCENARIO_SCHEMA


def test_each_typed_text_is_parsed_once(spark):
    checked = scenario_validation(spark.createDataFrame([], SCENARIO_SCHEMA))
    for rows in (checked, checked.where("valid"), checked.where("NOT valid").select("request_id", "reasons")):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count(NUMBER_PATTERN) == 1


def test_typed_numbers_in_other_digits_and_forms(spark):
    # Made up for this test.
    typed = {" 12.5\t": 12.5, "-3": -3.0, "٣٥": 35.0, "1_0": 10.0, "+5": 5.0, ".5": 0.5, "5.": 5.0, "1e1": 10.0,
             "-nan": None, "inf": None, "1.2.3": None, "-": None, "1-2": None, "12\n": 12.0, "": None, "5d": None}
    other = [None] * (len(SCENARIO_SCHEMA) - 4)
    at = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame([(i, at, at, text, *other) for i, text in enumerate(typed)], SCENARIO_SCHEMA)
    found = {r.request_id: r.temperature for r in scenario_validation(rows).collect()}
    assert [found[i] for i in range(len(typed))] == list(typed.values())
