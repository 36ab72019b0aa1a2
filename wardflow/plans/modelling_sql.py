"""Reference SQL (DuckDB dialect) for the train-only preprocessing jobs in
:mod:`wardflow.plans.modelling`."""

from wardflow.plans.curated_sql import CURATED_CTES

# Train rows of the grouped split with every predictor, calendar features included.
TRAIN_CTES = CURATED_CTES.strip() + """,
train AS (
  SELECT m.*, month(m.admission_datetime) AS admission_month,
         dayname(m.admission_datetime) AS admission_day_of_week,
         isodow(m.admission_datetime) >= 6 AS weekend_admission,
         CASE WHEN month(m.admission_datetime) IN (12, 1, 2) THEN 'winter'
              WHEN month(m.admission_datetime) IN (3, 4, 5) THEN 'spring'
              WHEN month(m.admission_datetime) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS admission_season
  FROM ms m JOIN gsplit g ON m.admission_id = g.admission_id WHERE g.split = 'train')
"""

NUMERIC_FEATURES = ("age", "deprivation_decile", "comorbidity_count", "previous_admissions_12m",
                    "initial_news2_score", "diagnosis_count", "secondary_diagnosis_count", "occupancy_rate",
                    "staff_to_bed_ratio", "admission_hour", "admission_month")
CATEGORICAL_FEATURES = ("sex", "postcode_region", "admission_type", "source_of_admission", "mobility_status",
                        "primary_diagnosis_group", "primary_diagnosis_complexity", "admission_day_of_week",
                        "admission_season")

_NUM_LONG = "\n  UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f}::DOUBLE AS value FROM train" for f in NUMERIC_FEATURES)
_CAT_LONG = "\n  UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS feature, coalesce({c}::VARCHAR, '__missing__') AS level FROM train"
    for c in CATEGORICAL_FEATURES)

FIT_NUMERIC_STATE_SQL = "WITH " + TRAIN_CTES + f""",
long AS (
  {_NUM_LONG}),
med AS (SELECT feature, coalesce(quantile_cont(value, 0.5), 0.0) AS median FROM long GROUP BY feature)
SELECT l.feature, m.median, avg(coalesce(l.value, m.median)) AS mean,
       CASE WHEN stddev_pop(coalesce(l.value, m.median)) = 0 THEN 1.0
            ELSE stddev_pop(coalesce(l.value, m.median)) END AS scale,
       avg(CASE WHEN l.value IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate
FROM long l JOIN med m ON l.feature = m.feature
GROUP BY l.feature, m.median
"""

FIT_CATEGORY_LEVELS_SQL = "WITH " + TRAIN_CTES + f""",
levels AS (
  {_CAT_LONG})
SELECT feature, level, (row_number() OVER (PARTITION BY feature ORDER BY level) - 1)::INT AS level_index
FROM levels
UNION ALL
SELECT 'weekend_admission',
       CASE WHEN count(*) FILTER (WHERE weekend_admission) > count(*) FILTER (WHERE NOT weekend_admission)
            THEN 'true' ELSE 'false' END, 0
FROM train
"""
