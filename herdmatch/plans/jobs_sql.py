"""Reference SQL for the relational jobs, in DuckDB's dialect.

Each constant states, over views named after the input tables, what the job
of the same name in :mod:`herdmatch.plans.jobs` returns. Tests run both and
compare. NaN is turned into NULL explicitly because DuckDB, like Spark, sorts
NaN above every number.
"""

from herdmatch.functions.text import NUMBER_PATTERN, WHITESPACE_CLASS, _DIGIT_FROM, _DIGIT_TO

def _norm(col: str) -> str:
    return f"lower(regexp_replace({col}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'))"


_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

# Current climate, current sites, their join, the grid and its labels.
_BASE = f"""
WITH climate_now AS (
  SELECT region_id, reading_id, recorded_at, loaded_at,
         {_NAN.format(c='temperature')} AS temperature, {_NAN.format(c='humidity')} AS humidity,
         {_NAN.format(c='rainfall')} AS rainfall, {_NAN.format(c='wind_speed')} AS wind_speed,
         season_trend
  FROM region_climate
  QUALIFY row_number() OVER (PARTITION BY region_id
                             ORDER BY recorded_at DESC, loaded_at DESC, reading_id DESC) = 1
), sites_now AS (
  SELECT region_id, soil_type, {_NAN.format(c='altitude')} AS altitude,
         {_NAN.format(c='vegetation_index')} AS vegetation_index,
         disease_risk, water_availability, updated_at
  FROM region_sites
  QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY updated_at DESC) = 1
), joined AS (
  SELECT c.region_id, temperature, humidity, rainfall, wind_speed, season_trend,
         soil_type, altitude, vegetation_index, disease_risk, water_availability
  FROM climate_now c JOIN sites_now s USING (region_id)
), breeds AS (
  SELECT breed_id, breed_name, heat_tolerance, cold_tolerance,
         {_NAN.format(c='milk_yield')} AS milk_yield, {_NAN.format(c='meat_yield')} AS meat_yield,
         disease_resistance, feed_requirement
  FROM breed_traits
), grid AS (
  SELECT * FROM joined CROSS JOIN breeds
), points AS (
  SELECT *,
    CASE WHEN temperature >= 35 THEN
           CASE lower(heat_tolerance) WHEN 'high' THEN 2 WHEN 'medium' THEN 1 ELSE 0 END
         WHEN temperature <= 15 THEN
           CASE lower(cold_tolerance) WHEN 'high' THEN 2 WHEN 'medium' THEN 1 ELSE 0 END
         WHEN lower(heat_tolerance) = 'medium' OR lower(cold_tolerance) = 'medium' THEN 1
         ELSE 0 END AS temp_points,
    CASE WHEN coalesce(humidity >= 75 OR rainfall >= 1500, false) THEN
           CASE lower(disease_resistance) WHEN 'high' THEN 2 WHEN 'medium' THEN 1 ELSE 0 END
         WHEN lower(disease_resistance) IN ('high', 'medium') THEN 1 ELSE 0 END AS moisture_points,
    CASE WHEN lower(water_availability) IN ('high', 'medium') THEN
           CASE WHEN lower(feed_requirement) IN ('high', 'medium') THEN 1 ELSE 0 END
         WHEN lower(feed_requirement) = 'low' THEN 2 ELSE 0 END AS water_points,
    CASE WHEN lower(disease_risk) = 'high' THEN
           CASE lower(disease_resistance) WHEN 'high' THEN 1 WHEN 'low' THEN -1 ELSE 0 END
         ELSE 0 END AS disease_points
  FROM grid
), labelled AS (
  SELECT *, temp_points + moisture_points + water_points + disease_points AS total_points,
    CASE WHEN temp_points + moisture_points + water_points + disease_points <= 1 THEN 0
         WHEN temp_points + moisture_points + water_points + disease_points >= 3 THEN 2
         ELSE 1 END AS suitability_label
  FROM points
)
"""

_LABEL_NAME = ("CASE {c} WHEN 0 THEN 'Not suitable' WHEN 1 THEN 'Moderately suitable' "
               "WHEN 2 THEN 'Best fit' END")

CURRENT_CLIMATE_SQL = _BASE + "SELECT * FROM climate_now"

CURRENT_SITES_SQL = _BASE + "SELECT * FROM sites_now"

SITE_JOIN_SQL = _BASE + "SELECT * FROM joined"

MISSING_REGIONS_SQL = """
SELECT region_id, CASE WHEN max(c) = 1 THEN 'climate' ELSE 'site' END AS present_in
FROM (SELECT region_id, 1 AS c, 0 AS s FROM region_climate
      UNION ALL SELECT region_id, 0, 1 FROM region_sites)
GROUP BY region_id HAVING max(c) <> max(s)
"""

CANDIDATE_GRID_SQL = _BASE + "SELECT * FROM grid"

RULE_POINTS_SQL = _BASE + """
SELECT region_id, breed_id, temp_points, moisture_points, water_points, disease_points,
       total_points FROM labelled
"""

SUITABILITY_LABELS_SQL = _BASE + f"""
SELECT region_id, breed_id, suitability_label,
       {_LABEL_NAME.format(c='suitability_label')} AS label_name FROM labelled
"""

LABEL_DISTRIBUTION_SQL = _BASE + f"""
SELECT suitability_label, {_LABEL_NAME.format(c='suitability_label')} AS label_name,
       count(*) AS n_pairs FROM labelled GROUP BY suitability_label
"""

REGION_LABEL_COUNTS_SQL = _BASE + """
, per_region AS (
  SELECT region_id,
         count(*) FILTER (WHERE suitability_label = 0) AS n_not_suitable,
         count(*) FILTER (WHERE suitability_label = 1) AS n_moderately_suitable,
         count(*) FILTER (WHERE suitability_label = 2) AS n_best_fit,
         max(total_points) AS best_total
  FROM labelled GROUP BY region_id)
SELECT p.region_id, n_not_suitable, n_moderately_suitable, n_best_fit, best_total,
       (SELECT count(*) FROM labelled l
        WHERE l.region_id = p.region_id AND l.total_points = p.best_total) AS n_at_best
FROM per_region p
"""

BREED_LABEL_COUNTS_SQL = _BASE + """
SELECT b.breed_id, b.breed_name,
       count(l.region_id) FILTER (WHERE l.suitability_label = 2) AS n_best_fit,
       count(l.region_id) FILTER (WHERE l.suitability_label = 1) AS n_moderately_suitable,
       count(l.region_id) FILTER (WHERE l.suitability_label = 0) AS n_not_suitable,
       CASE WHEN (SELECT count(*) FROM joined) = 0 THEN 0.0
            ELSE (count(l.region_id) FILTER (WHERE l.suitability_label = 2))::DOUBLE
                 / (SELECT count(*) FROM joined) END AS best_fit_share
FROM breed_traits b LEFT JOIN labelled l ON l.breed_id = b.breed_id
GROUP BY b.breed_id, b.breed_name
"""

_LEVEL = "CASE WHEN lower({c}) IN ('low', 'medium', 'high') THEN lower({c}) ELSE 'other' END"

CONDITION_COVERAGE_SQL = _BASE + f"""
SELECT CASE WHEN temperature >= 35 THEN 'hot' WHEN temperature <= 15 THEN 'cold'
            ELSE 'mild' END AS temp_band,
       coalesce(humidity >= 75 OR rainfall >= 1500, false) AS wet,
       {_LEVEL.format(c='water_availability')} AS water_level,
       {_LEVEL.format(c='disease_risk')} AS risk_level,
       count(*) AS n_regions
FROM joined GROUP BY ALL
"""

TRAIT_COVERAGE_SQL = f"""
SELECT {_LEVEL.format(c='heat_tolerance')} AS heat_level,
       {_LEVEL.format(c='cold_tolerance')} AS cold_level,
       {_LEVEL.format(c='disease_resistance')} AS resistance_level,
       {_LEVEL.format(c='feed_requirement')} AS feed_level,
       count(*) AS n_breeds
FROM breed_traits GROUP BY ALL
"""

RULE_RECOMMENDATIONS_SQL = _BASE + """
SELECT region_id, rank::INTEGER AS rank, breed_id, breed_name, total_points, suitability_label
FROM (SELECT *, row_number() OVER (PARTITION BY region_id
                                   ORDER BY total_points DESC, breed_id) AS rank
      FROM labelled)
WHERE rank <= 5
"""

FIRST_REGIONS_SQL = _BASE + """
SELECT row_number() OVER (ORDER BY region_id)::INTEGER AS position, *
FROM (SELECT * FROM joined ORDER BY region_id LIMIT 5)
"""

TABLE_SHAPES_SQL = """
SELECT 'breed_traits' AS table_name, count(*) AS n_rows, 8 AS n_columns FROM breed_traits
UNION ALL SELECT 'region_sites', count(*), 7 FROM region_sites
UNION ALL SELECT 'region_climate', count(*), 9 FROM region_climate
UNION ALL SELECT 'scenario_requests', count(*), 14 FROM scenario_requests
UNION ALL SELECT 'region_lookups', count(*), 4 FROM region_lookups
"""

DUPLICATE_REGION_KEYS_SQL = """
SELECT 'region_climate' AS table_name, region_id, count(*) AS n_rows,
       count(DISTINCT reading_id) AS n_versions, count(*) - count(DISTINCT reading_id) AS n_copies
FROM region_climate GROUP BY region_id HAVING count(*) > 1
UNION ALL
SELECT 'region_sites', region_id, count(*), count(DISTINCT updated_at),
       count(*) - count(DISTINCT updated_at)
FROM region_sites GROUP BY region_id HAVING count(*) > 1
"""

LOOKUP_CONDITIONS_SQL = _BASE + """
SELECT l.lookup_id, j.*
FROM (SELECT DISTINCT lookup_id, region_id FROM region_lookups) l
JOIN joined j USING (region_id)
"""

UNKNOWN_REGION_LOOKUPS_SQL = """
WITH presence AS (
  SELECT region_id, max(c) = 1 AS has_climate, max(s) = 1 AS has_site
  FROM (SELECT region_id, 1 AS c, 0 AS s FROM region_climate
        UNION ALL SELECT region_id, 0, 1 FROM region_sites) GROUP BY region_id
)
SELECT lookup_id, region_id,
       CASE WHEN p.region_id IS NULL THEN 'unknown_region'
            WHEN NOT has_site THEN 'no_site' ELSE 'no_climate' END AS reason
FROM (SELECT DISTINCT lookup_id, region_id FROM region_lookups) l
LEFT JOIN presence p USING (region_id)
WHERE p.region_id IS NULL OR NOT (has_climate AND has_site)
"""


def _range(col: str, lo: float, hi: float) -> str:
    return (f"CASE WHEN {col} IS NULL OR isnan({col}) THEN '{col}:missing' "
            f"WHEN NOT ({col} BETWEEN {lo} AND {hi}) THEN '{col}:out_of_range' END")


def _choice(col: str, accepted: list[str]) -> str:
    values = ", ".join(f"'{v}'" for v in accepted)
    return (f"CASE WHEN {col} IS NULL THEN '{col}:missing' "
            f"WHEN {_norm(col)} NOT IN ({values}) THEN '{col}:unknown' END")


_SEASONS = ["cold", "dry", "hot", "hot-dry", "humid", "temperate", "wet"]
_SOILS = ["red", "black", "alluvial", "sandy", "clay", "loamy", "rocky"]
_LEVELS = ["low", "medium", "high"]

CLIMATE_READING_CHECKS_SQL = f"""
SELECT reading_id, region_id, len(reasons) = 0 AS valid, reasons FROM (
  SELECT reading_id, region_id, list_filter([
    {_range('temperature', -50, 60)}, {_range('humidity', 0, 100)},
    {_range('rainfall', 0, 10000)}, {_range('wind_speed', 0, 200)},
    {_choice('season_trend', _SEASONS)}], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT DISTINCT * FROM region_climate))
"""

SITE_CHECKS_SQL = f"""
SELECT region_id, updated_at, len(reasons) = 0 AS valid, reasons FROM (
  SELECT region_id, updated_at, list_filter([
    {_choice('soil_type', _SOILS)}, {_range('altitude', -400, 9000)},
    {_range('vegetation_index', 0, 1)}, {_choice('disease_risk', _LEVELS)},
    {_choice('water_availability', _LEVELS)}], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT DISTINCT * FROM region_sites))
"""

_TRAITS = ["heat_tolerance", "cold_tolerance", "disease_resistance", "feed_requirement"]

BREED_CATALOGUE_CLEAN_SQL = f"""
SELECT breed_id, breed_name, heat_tolerance, cold_tolerance, milk_yield, meat_yield,
       disease_resistance, feed_requirement,
       list_filter([{', '.join(
           f"CASE WHEN coalesce({t} IN ('low', 'medium', 'high'), false) THEN NULL ELSE '{t}' END"
           for t in _TRAITS)}], lambda x: x IS NOT NULL) AS bad_traits
FROM (SELECT breed_id, breed_name, {_norm('heat_tolerance')} AS heat_tolerance,
             {_norm('cold_tolerance')} AS cold_tolerance,
             {_NAN.format(c='milk_yield')} AS milk_yield, {_NAN.format(c='meat_yield')} AS meat_yield,
             {_norm('disease_resistance')} AS disease_resistance,
             {_norm('feed_requirement')} AS feed_requirement
      FROM breed_traits)
"""

_SPELLING_PARTS = [("region_climate", "season_trend"), ("region_sites", "soil_type"),
                   ("region_sites", "disease_risk"), ("region_sites", "water_availability"),
                   *[("breed_traits", t) for t in _TRAITS],
                   *[("scenario_requests", c) for c in
                     ["water_availability", "disease_risk", "region_type", "soil_type",
                      "season_trend"]]]

CATEGORY_SPELLINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, "
    f"{_norm(c)} AS normalised, count(*) AS n_rows FROM {t} GROUP BY {c}"
    for t, c in _SPELLING_PARTS)

_NUMBER_RANGES = [("temperature", -50, 60), ("humidity", 0, 100), ("rainfall", 0, 10000),
                  ("wind_speed", 0, 200), ("altitude", -400, 9000), ("vegetation_index", 0, 1)]
_CHOICES = [("water_availability", _LEVELS), ("disease_risk", _LEVELS),
            ("region_type", ["urban", "rural"]), ("soil_type", _SOILS), ("season_trend", _SEASONS)]


def _number_status(col: str, lo: float, hi: float) -> str:
    cleaned = (f"translate(regexp_replace({col}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'), "
               f"'{_DIGIT_FROM}', '{_DIGIT_TO}')")
    value = f"TRY_CAST(replace({cleaned}, '_', '') AS DOUBLE)"
    return (f"CASE WHEN {col} IS NULL THEN 'missing' "
            f"WHEN NOT regexp_full_match({cleaned}, '{NUMBER_PATTERN}') THEN 'not_a_number' "
            f"WHEN {value} IS NULL OR isnan({value}) OR isinf({value}) "
            f"OR NOT ({value} BETWEEN {lo} AND {hi}) THEN 'out_of_range' ELSE 'ok' END",
            value)


_CHECKS_CTE = "WITH req AS (SELECT DISTINCT * FROM scenario_requests), checked AS (SELECT request_id, " + ", ".join(
    [f"{_number_status(c, lo, hi)[0]} AS {c}_status, {_number_status(c, lo, hi)[1]} AS {c}_parsed, {c} AS {c}_raw"
     for c, lo, hi in _NUMBER_RANGES]
    + [f"CASE WHEN {c} IS NULL THEN 'missing' WHEN {_norm(c)} IN ({', '.join(repr(v) for v in acc)}) "
       f"THEN 'ok' ELSE 'not_allowed' END AS {c}_status, {_norm(c)} AS {c}_parsed"
       for c, acc in _CHOICES]) + " FROM req)\n"

SCENARIO_NUMBER_CHECKS_SQL = _CHECKS_CTE + "\nUNION ALL\n".join(
    f"SELECT request_id, '{c}' AS field, {c}_raw AS raw, {c}_status AS status, "
    f"CASE WHEN {c}_status = 'ok' THEN {c}_parsed END AS value FROM checked"
    for c, _, _ in _NUMBER_RANGES)

SCENARIO_CHOICE_CHECKS_SQL = _CHECKS_CTE + "\nUNION ALL\n".join(
    f"SELECT request_id, '{c}' AS field, {c}_status AS status, "
    f"CASE WHEN {c}_status = 'ok' THEN {c}_parsed END AS value FROM checked"
    for c, _ in _CHOICES)

_ALL_FIELDS = [c for c, _, _ in _NUMBER_RANGES] + [c for c, _ in _CHOICES]

SCENARIO_VALIDATION_SQL = _CHECKS_CTE + f"""
SELECT request_id, len(reasons) = 0 AS valid, reasons, {', '.join(_ALL_FIELDS)} FROM (
  SELECT request_id,
    list_filter([{', '.join(f"CASE WHEN {c}_status <> 'ok' THEN '{c}:' || {c}_status END" for c in _ALL_FIELDS)}],
                lambda x: x IS NOT NULL) AS reasons,
    {', '.join(f"CASE WHEN {c}_status = 'ok' THEN {c}_parsed END AS {c}" for c in _ALL_FIELDS)}
  FROM checked)
"""

REJECTION_REASON_COUNTS_SQL = _CHECKS_CTE + f"""
SELECT field, status, count(*) AS n_requests,
       count(*)::DOUBLE / (SELECT count(*) FROM checked) AS share
FROM ({' UNION ALL '.join(f"SELECT '{c}' AS field, {c}_status AS status FROM checked" for c in _ALL_FIELDS)})
WHERE status <> 'ok' GROUP BY field, status
"""

_MEASURES = ["temperature", "humidity", "rainfall", "wind_speed", "altitude", "vegetation_index"]

ZONE_FEATURES_SQL = _BASE + f"""
, complete AS (SELECT * FROM joined WHERE {' AND '.join(f'{m} IS NOT NULL' for m in _MEASURES)})
, stats AS (SELECT {', '.join(f'avg({m}) AS m_{m}, stddev_pop({m}) AS s_{m}' for m in _MEASURES)} FROM complete)
SELECT region_id, {', '.join(f'CASE WHEN s_{m} = 0 THEN 0.0 ELSE ({m} - m_{m}) / s_{m} END AS z_{m}' for m in _MEASURES)}
FROM complete, stats
"""

_RULE_LABEL = """CASE WHEN (
    CASE WHEN {t} >= 35 THEN CASE lower(heat_tolerance) WHEN 'high' THEN 2 WHEN 'medium' THEN 1 ELSE 0 END
         WHEN {t} <= 15 THEN CASE lower(cold_tolerance) WHEN 'high' THEN 2 WHEN 'medium' THEN 1 ELSE 0 END
         WHEN lower(heat_tolerance) = 'medium' OR lower(cold_tolerance) = 'medium' THEN 1 ELSE 0 END
  + CASE WHEN coalesce({h} >= 75 OR {r} >= 1500, false) THEN
           CASE lower(disease_resistance) WHEN 'high' THEN 2 WHEN 'medium' THEN 1 ELSE 0 END
         WHEN lower(disease_resistance) IN ('high', 'medium') THEN 1 ELSE 0 END
  + CASE WHEN lower(water_availability) IN ('high', 'medium') THEN
           CASE WHEN lower(feed_requirement) IN ('high', 'medium') THEN 1 ELSE 0 END
         WHEN lower(feed_requirement) = 'low' THEN 2 ELSE 0 END
  + CASE WHEN lower(disease_risk) = 'high' THEN
           CASE lower(disease_resistance) WHEN 'high' THEN 1 WHEN 'low' THEN -1 ELSE 0 END
         ELSE 0 END) AS total
"""

LABEL_CHANGES_SQL = _BASE + """
, ranked AS (
  SELECT DISTINCT region_id, reading_id, recorded_at, loaded_at,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS h,
         CASE WHEN isnan(rainfall) THEN NULL ELSE rainfall END AS r
  FROM region_climate
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY region_id
                               ORDER BY recorded_at DESC, loaded_at DESC, reading_id DESC) AS pos
  FROM ranked
), two AS (
  SELECT c.region_id, p.reading_id AS previous_reading_id, c.reading_id AS current_reading_id,
         p.t AS pt, p.h AS ph, p.r AS pr, c.t AS ct, c.h AS ch, c.r AS cr
  FROM ordered c JOIN ordered p ON c.region_id = p.region_id AND c.pos = 1 AND p.pos = 2
), pairs AS (
  SELECT two.*, s.disease_risk, s.water_availability, b.*
  FROM two JOIN sites_now s USING (region_id) JOIN (SELECT region_id FROM joined) j USING (region_id)
  CROSS JOIN breeds b
), relabelled AS (
  SELECT region_id, breed_id, previous_reading_id, current_reading_id,
""" + _RULE_LABEL.replace(" AS total", " AS previous_total").format(t="pt", h="ph", r="pr").replace("CASE WHEN (", "(", 1) + """,
""" + _RULE_LABEL.replace(" AS total", " AS current_total").format(t="ct", h="ch", r="cr").replace("CASE WHEN (", "(", 1) + """
  FROM pairs
)
SELECT region_id, breed_id, previous_reading_id, current_reading_id,
       CASE WHEN previous_total <= 1 THEN 0 WHEN previous_total >= 3 THEN 2 ELSE 1 END AS previous_label,
       CASE WHEN current_total <= 1 THEN 0 WHEN current_total >= 3 THEN 2 ELSE 1 END AS current_label
FROM relabelled
WHERE (CASE WHEN previous_total <= 1 THEN 0 WHEN previous_total >= 3 THEN 2 ELSE 1 END)
   <> (CASE WHEN current_total <= 1 THEN 0 WHEN current_total >= 3 THEN 2 ELSE 1 END)
"""

LATE_READINGS_BY_REGION_SQL = """
WITH readings AS (SELECT DISTINCT reading_id, region_id, recorded_at, loaded_at FROM region_climate),
checked AS (
    SELECT region_id, CASE WHEN EXISTS (
        SELECT 1 FROM readings other WHERE other.region_id = r.region_id AND other.loaded_at < r.loaded_at
                                       AND other.recorded_at > r.recorded_at)
        THEN (epoch_us(loaded_at) - epoch_us(recorded_at)) / 3600000000 END AS delay
    FROM readings r)
SELECT region_id, count(delay) AS n_late, avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM checked GROUP BY region_id
"""

LATE_READINGS_SQL = """
WITH readings AS (SELECT DISTINCT reading_id, region_id, recorded_at, loaded_at FROM region_climate)
SELECT r.reading_id, r.region_id, r.recorded_at, r.loaded_at,
       (epoch_us(r.loaded_at) - epoch_us(r.recorded_at)) / 3600000000 AS delay_hours, count(*) AS newer_count
FROM readings r JOIN readings other
  ON other.region_id = r.region_id AND other.loaded_at < r.loaded_at AND other.recorded_at > r.recorded_at
GROUP BY ALL
"""
