"""Reference SQL for the split, encoding and stand-in metric jobs, in DuckDB's dialect.

Each constant states what the job of :mod:`herdmatch.plans.modelling` with
the matching name returns, over views named after the input tables. The
split is computed here the slow, obvious way (one window per label) to check
the bucketed version.
"""

from herdmatch.functions.text import WHITESPACE_CLASS
from herdmatch.plans.jobs_sql import _BASE, _LABEL_NAME

_NUMERIC = ["temperature", "humidity", "rainfall", "wind_speed", "altitude", "vegetation_index",
            "milk_yield", "meat_yield"]
_CATEGORICAL = ["season_trend", "soil_type", "disease_risk", "water_availability",
                "heat_tolerance", "cold_tolerance", "disease_resistance", "feed_requirement"]


def _norm(col: str) -> str:
    return f"lower(regexp_replace({col}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'))"


_SPLIT = _BASE.rstrip().rstrip(")") + f""")
, elig AS (
  SELECT *, md5('42:' || region_id || ':' || breed_id) AS h FROM labelled
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _NUMERIC)}
), tot AS (
  SELECT count(*) AS n, (3 * count(*) + 9) // 10 AS t FROM elig
), per AS (
  SELECT suitability_label AS c, count(*) AS nc FROM elig GROUP BY 1
), q AS (
  SELECT c, (t * nc) // n AS base, (t * nc) % n AS rem FROM per, tot
), quota AS (
  SELECT c, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, c)
                             <= (SELECT t FROM tot) - (SELECT sum(base) FROM q) THEN 1 ELSE 0 END AS quota
  FROM q
), split AS (
  SELECT e.*, row_number() OVER (PARTITION BY suitability_label ORDER BY h, region_id, breed_id)
              <= quota AS in_test
  FROM elig e JOIN quota ON c = suitability_label
), train AS (SELECT * FROM split WHERE NOT in_test)
"""

STRATIFIED_SPLIT_SQL = _SPLIT + "SELECT region_id, breed_id, suitability_label, in_test FROM split"

SPLIT_SUMMARY_SQL = _SPLIT + """
SELECT l.suitability_label, count(*) AS n_labelled,
       count(*) FILTER (WHERE s.in_test IS NULL) AS n_left_out,
       count(*) FILTER (WHERE s.in_test) AS n_test,
       count(*) FILTER (WHERE NOT s.in_test) AS n_train
FROM labelled l LEFT JOIN split s USING (region_id, breed_id)
GROUP BY l.suitability_label
"""

SCALING_STATS_SQL = _SPLIT + "\nUNION ALL\n".join(
    f"SELECT {i}::INT AS ordinal, '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS std FROM train"
    for i, c in enumerate(_NUMERIC))

_LEVELS = _SPLIT.rstrip() + ", levels AS (\n" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT {i} AS f, '{c}' AS feature, {_norm(c)} AS level FROM train "
    f"WHERE {_norm(c)} IS NOT NULL AND {_norm(c)} <> ''" for i, c in enumerate(_CATEGORICAL)) + """
), positioned AS (
  SELECT f, feature, level, (7 + row_number() OVER (ORDER BY f, level))::INT AS position FROM levels
), stats AS (
  SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _NUMERIC) + """ FROM train
)
"""

CATEGORY_LEVELS_SQL = _LEVELS + "SELECT feature, level, position FROM positioned"

_SCALED = ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END" for c in _NUMERIC)
_CASE = " ".join(f"WHEN {i} THEN {_norm(c)}" for i, c in enumerate(_CATEGORICAL))

FEATURE_MATRIX_SQL = _LEVELS + f"""
, onehot AS (
  SELECT region_id, breed_id,
         list(CASE WHEN (CASE f {_CASE} END) = level THEN 1.0 ELSE 0.0 END ORDER BY position) AS ind
  FROM split, positioned GROUP BY region_id, breed_id
)
SELECT region_id, breed_id, in_test, suitability_label,
       list_concat([{_SCALED}], ind)::DOUBLE[] AS features
FROM split JOIN onehot USING (region_id, breed_id), stats
"""

_H = "('0x' || substr(md5('42:' || region_id || ':' || breed_id || ':{k}'), 1, 8))::BIGINT"
_STANDIN = f"""
, standin AS (
  SELECT *, ({_H.format(k=0)} + 1) / t AS p_not_suitable,
            ({_H.format(k=1)} + 1) / t AS p_moderately_suitable,
            ({_H.format(k=2)} + 1) / t AS p_best_fit
  FROM (SELECT *, {_H.format(k=0)} + {_H.format(k=1)} + {_H.format(k=2)} + 3 AS t FROM labelled)
), predicted AS (
  SELECT *, p_best_fit AS suitability_score,
         CASE WHEN p_not_suitable >= p_moderately_suitable AND p_not_suitable >= p_best_fit THEN 0
              WHEN p_moderately_suitable >= p_best_fit THEN 1 ELSE 2 END AS predicted_class
  FROM standin
), top AS (
  SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY suitability_score DESC, breed_id)::INT AS rank
  FROM predicted QUALIFY rank <= 5
), test_counts AS (
  SELECT p.suitability_label AS truth, predicted_class AS pred, count(*) AS n
  FROM predicted p JOIN split s USING (region_id, breed_id) WHERE s.in_test GROUP BY 1, 2
), per_class AS (
  SELECT cls, sum(tp) AS tp, sum(sup) AS support, sum(prd) AS predicted FROM (
    SELECT truth AS cls, CASE WHEN truth = pred THEN n ELSE 0 END AS tp, n AS sup, 0 AS prd FROM test_counts
    UNION ALL SELECT pred, 0, 0, n FROM test_counts) GROUP BY cls
), metrics AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
            CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall,
            CASE WHEN support + predicted > 0 THEN 2 * tp / (support + predicted) ELSE 0.0 END AS f1
  FROM per_class
)
"""
_STANDIN_BASE = _SPLIT.rstrip() + _STANDIN

PREDICTED_CLASS_SQL = _STANDIN_BASE + f"""
SELECT region_id, breed_id, p_not_suitable, p_moderately_suitable, p_best_fit, suitability_score,
       predicted_class::INT AS predicted_class, {_LABEL_NAME.format(c='predicted_class')} AS predicted_name
FROM predicted
"""

TOP_BREEDS_SQL = _STANDIN_BASE + """
SELECT region_id, rank, breed_id, breed_name, p_not_suitable, p_moderately_suitable, p_best_fit,
       suitability_score FROM top
"""

STAR_RATINGS_SQL = _STANDIN_BASE + """
SELECT region_id, rank, breed_id, p_best_fit, stars,
       repeat('★', stars) || repeat('☆', 5 - stars) AS rating
FROM (SELECT *, (CASE WHEN p_best_fit >= 0.9 THEN 5 WHEN p_best_fit >= 0.75 THEN 4
                      WHEN p_best_fit >= 0.6 THEN 3 WHEN p_best_fit >= 0.4 THEN 2 ELSE 1 END)::INT AS stars
      FROM top)
"""

CONFUSION_MATRIX_SQL = _STANDIN_BASE + """
SELECT c::INT AS true_label,
       coalesce(sum(n) FILTER (WHERE pred = 0), 0)::BIGINT AS pred_0,
       coalesce(sum(n) FILTER (WHERE pred = 1), 0)::BIGINT AS pred_1,
       coalesce(sum(n) FILTER (WHERE pred = 2), 0)::BIGINT AS pred_2
FROM (VALUES (0), (1), (2)) v(c) LEFT JOIN test_counts ON truth = c GROUP BY c
"""

MACRO_METRICS_SQL = _STANDIN_BASE + """
SELECT sum(support)::BIGINT AS n_test, sum(tp) / sum(support) AS accuracy,
       avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1
FROM metrics
"""

CLASSIFICATION_REPORT_SQL = _STANDIN_BASE + f"""
SELECT {_LABEL_NAME.format(c='cls')} AS row_name, precision, recall, f1, support::BIGINT AS support
FROM metrics
UNION ALL SELECT 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support)::BIGINT FROM metrics
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM metrics
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT FROM metrics
"""
