"""Checks that separate usable rows from rows to quarantine, with reasons.

Each check is one projection: every failing column contributes a
``'<column>:<status>'`` entry to a ``reasons`` array (nulls compacted away),
and a row is valid when that array is empty. Duplicated rows are removed by
their key first, so a resent row is checked once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from herdmatch.functions.text import is_missing_number, is_typed_number, normalise, typed_text, typed_value

# Accepted ranges, both ends inclusive.
CLIMATE_RANGES = {"temperature": (-50.0, 60.0), "humidity": (0.0, 100.0),
                  "rainfall": (0.0, 10000.0), "wind_speed": (0.0, 200.0)}
SITE_RANGES = {"altitude": (-400.0, 9000.0), "vegetation_index": (0.0, 1.0)}
SCENARIO_RANGES = {**CLIMATE_RANGES, **SITE_RANGES}

# Accepted category values after normalising (strip, lower-case).
LEVELS = ["low", "medium", "high"]
SEASONS = ["cold", "dry", "hot", "hot-dry", "humid", "temperate", "wet"]
SOILS = ["red", "black", "alluvial", "sandy", "clay", "loamy", "rocky"]
REGION_TYPES = ["urban", "rural"]
SCENARIO_CHOICES = {"water_availability": LEVELS, "disease_risk": LEVELS,
                    "region_type": REGION_TYPES, "soil_type": SOILS, "season_trend": SEASONS}

SCENARIO_NUMBER_FIELDS = ["temperature", "humidity", "rainfall", "wind_speed", "altitude",
                          "vegetation_index"]
SCENARIO_CHOICE_FIELDS = ["water_availability", "disease_risk", "region_type", "soil_type",
                          "season_trend"]
SCENARIO_FIELDS = SCENARIO_NUMBER_FIELDS + SCENARIO_CHOICE_FIELDS

BREED_TRAITS = ["heat_tolerance", "cold_tolerance", "disease_resistance", "feed_requirement"]

# Category columns of every input table, for the spelling report.
CATEGORY_COLUMNS = {
    "region_climate": ["season_trend"],
    "region_sites": ["soil_type", "disease_risk", "water_availability"],
    "breed_traits": BREED_TRAITS,
    "scenario_requests": SCENARIO_CHOICE_FIELDS,
}


def _range_reason(name: str, lo: float, hi: float) -> Column:
    c = F.col(name)
    return (F.when(is_missing_number(c), F.lit(f"{name}:missing"))
            .when(~c.between(lo, hi), F.lit(f"{name}:out_of_range")))


def _choice_reason(name: str, accepted: list[str]) -> Column:
    c = F.col(name)
    return (F.when(c.isNull(), F.lit(f"{name}:missing"))
            .when(~normalise(c).isin(*accepted), F.lit(f"{name}:unknown")))


def _with_reasons(df: DataFrame, reasons: list[Column]) -> DataFrame:
    return (df.withColumn("reasons", F.array_compact(F.array(*reasons)))
            .withColumn("valid", F.size("reasons") == 0))


def climate_reasons() -> dict[str, Column]:
    """Per column of a reading, the reason why its value fails; null where it does not."""
    return {c: _range_reason(c, lo, hi) for c, (lo, hi) in CLIMATE_RANGES.items()} | {
        "season_trend": _choice_reason("season_trend", SEASONS)}


def site_reasons() -> dict[str, Column]:
    """The same per column of a site record."""
    return {"soil_type": _choice_reason("soil_type", SOILS),
            "altitude": _range_reason("altitude", *SITE_RANGES["altitude"]),
            "vegetation_index": _range_reason("vegetation_index", *SITE_RANGES["vegetation_index"]),
            "disease_risk": _choice_reason("disease_risk", LEVELS),
            "water_availability": _choice_reason("water_availability", LEVELS)}


def climate_reading_checks(readings: DataFrame) -> DataFrame:
    """Distinct readings with ``valid`` and ``reasons`` (ranges, season names)."""
    return _with_reasons(readings.dropDuplicates(["reading_id"]), list(climate_reasons().values()))


def site_checks(site_rows: DataFrame) -> DataFrame:
    """Distinct site records with ``valid`` and ``reasons`` (ranges, categories)."""
    return _with_reasons(site_rows.dropDuplicates(["region_id", "updated_at"]), list(site_reasons().values()))


def clean_breed_catalogue(breeds: DataFrame) -> DataFrame:
    """Breeds with normalised traits and ``bad_traits``: traits null or not low/medium/high."""
    out = breeds.select(
        "breed_id", "breed_name",
        *[normalise(F.col(t)).alias(t) for t in ("heat_tolerance", "cold_tolerance")],
        F.when(~F.isnan("milk_yield"), F.col("milk_yield")).alias("milk_yield"),
        F.when(~F.isnan("meat_yield"), F.col("meat_yield")).alias("meat_yield"),
        *[normalise(F.col(t)).alias(t) for t in ("disease_resistance", "feed_requirement")])
    bad = [F.when(~F.coalesce(F.col(t).isin(*LEVELS), F.lit(False)), F.lit(t)) for t in BREED_TRAITS]
    return out.withColumn("bad_traits", F.array_compact(F.array(*bad)))


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count (copies included) and column count of each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows",
                     F.lit(len(df.columns)).alias("n_columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored spelling of each category column with its normalised form and count."""
    parts = []
    for name, cols in CATEGORY_COLUMNS.items():
        if name not in tables:
            continue
        long = tables[name].select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols
        ])).alias("kv")).select("kv.*")
        parts.append(long.groupBy("column_name", "raw_value")
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "column_name", "raw_value",
                             normalise(F.col("raw_value")).alias("normalised"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_requests(requests: DataFrame) -> DataFrame:
    """What-if requests with retried copies (same ``request_id``) counted once."""
    return requests.dropDuplicates(["request_id"])


def _with(entries: Column, have: tuple[str, ...], name: str, make: Callable[[Column], Column]) -> Column:
    """``entries`` with the field ``name`` added: made once for each entry, however often later steps read it."""
    return F.transform(entries, lambda e: F.struct(*[e[f].alias(f) for f in have], make(e).alias(name)))


def _number_checks(entries: Column) -> Column:
    """Status and value of typed numbers; each entry has raw, low and high."""
    limits = ("raw", "low", "high")
    entries = _with(entries, limits, "text", lambda e: typed_text(e["raw"]))
    entries = _with(entries, (*limits, "text"), "is_number", lambda e: is_typed_number(e["text"]))
    entries = _with(entries, (*limits, "is_number"), "value", lambda e: F.when(e["is_number"], typed_value(e["text"])))

    def check(entry: Column) -> Column:
        value = entry["value"]
        inside = ~F.isnan(value) & value.between(entry["low"], entry["high"])
        status = (F.when(entry["raw"].isNull(), F.lit("missing"))
                  .when(~entry["is_number"], F.lit("not_a_number"))
                  .when(inside, F.lit("ok"))
                  .otherwise(F.lit("out_of_range")))
        return F.struct(status.alias("status"), F.when(inside, value).alias("value"))

    return F.transform(entries, check)


def _choice_checks(entries: Column) -> Column:
    """Status and normalised value of typed choices; each entry has raw and accepted."""
    def check(entry: Column) -> Column:
        accepted = F.array_contains(entry["accepted"], entry["norm"])
        status = (F.when(entry["raw"].isNull(), F.lit("missing"))
                  .when(accepted, F.lit("ok"))
                  .otherwise(F.lit("not_allowed")))
        return F.struct(status.alias("status"), F.when(accepted, entry["norm"]).alias("value"))

    return F.transform(_with(entries, ("raw", "accepted"), "norm", lambda e: normalise(e["raw"])), check)


def scenario_field_checks(requests: DataFrame) -> DataFrame:
    """Wide per-request checks: ``<field>_status`` and ``<field>_value`` for all eleven fields.

    One expression checks all numbers and one all choices, so the generated code stays small. Both are results of
    ``inline``, so a later filter on a status reads them instead of checking the text again.
    """
    numbers = F.array(*[F.struct(F.col(f).alias("raw"), F.lit(float(lo)).alias("low"), F.lit(float(hi)).alias("high"))
                        for f in SCENARIO_NUMBER_FIELDS for lo, hi in [SCENARIO_RANGES[f]]])
    choices = F.array(*[F.struct(F.col(f).alias("raw"), F.array(*map(F.lit, SCENARIO_CHOICES[f])).alias("accepted"))
                        for f in SCENARIO_CHOICE_FIELDS])
    checked = distinct_requests(requests).select("*", F.inline(F.array(F.struct(
        _number_checks(numbers).alias("_numbers"), _choice_checks(choices).alias("_choices")))))
    return checked.withColumns({
        f"{f}_{part}": F.col(group)[i][part]
        for group, fields in (("_numbers", SCENARIO_NUMBER_FIELDS), ("_choices", SCENARIO_CHOICE_FIELDS))
        for i, f in enumerate(fields) for part in ("status", "value")}).drop("_numbers", "_choices")


def _long(checked: DataFrame, fields: list[str], with_raw: bool, value_type: str) -> DataFrame:
    entries = [F.struct(F.lit(f).alias("field"),
                        *([F.col(f).alias("raw")] if with_raw else []),
                        F.col(f"{f}_status").alias("status"),
                        F.col(f"{f}_value").cast(value_type).alias("value"))
               for f in fields]
    return checked.select("request_id", F.inline(F.array(*entries)))


def scenario_number_checks(requests: DataFrame) -> DataFrame:
    """One row per distinct request and typed number: raw text, status and parsed value."""
    return _long(scenario_field_checks(requests), SCENARIO_NUMBER_FIELDS, True, "double")


def scenario_choice_checks(requests: DataFrame) -> DataFrame:
    """One row per distinct request and typed choice: status and normalised value."""
    return _long(scenario_field_checks(requests), SCENARIO_CHOICE_FIELDS, False, "string")


def scenario_validation(requests: DataFrame) -> DataFrame:
    """Clean scenario table: ``valid``, every ``'<field>:<status>'`` reason and the clean values."""
    checked = scenario_field_checks(requests)
    reasons = F.array_compact(F.array(*[
        F.when(F.col(f"{f}_status") != "ok", F.concat(F.lit(f + ":"), F.col(f"{f}_status")))
        for f in SCENARIO_FIELDS]))
    return checked.select(
        "request_id", (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"),
        *[F.col(f"{f}_value").alias(f) for f in SCENARIO_FIELDS])


def rejection_reason_counts(requests: DataFrame) -> DataFrame:
    """Requests per (field, failing status) and their share of all distinct requests.

    Each request has exactly one status per field, so a field's counts over
    all statuses add up to the number of distinct requests.
    """
    checked = scenario_field_checks(requests)
    entries = [F.struct(F.lit(f).alias("field"), F.col(f"{f}_status").alias("status"))
               for f in SCENARIO_FIELDS]
    long = checked.select(F.inline(F.array(*entries)))
    counts = long.groupBy("field", "status").agg(F.count(F.lit(1)).alias("n_requests"))
    total = F.sum("n_requests").over(Window.partitionBy("field"))
    return (counts.withColumn("share", F.col("n_requests") / total)
            .where(F.col("status") != "ok")
            .select("field", "status", "n_requests", "share"))
