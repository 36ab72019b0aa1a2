"""Reference SQL (DuckDB dialect) for the data-quality checks and the
serving-log jobs, over views named after the source tables."""

from wardflow.sources.tables import SOURCE_SCHEMAS

# Declared key of each clinical table rendered as text.
_KEY_TEXT = {
    "patients": "patient_id",
    "admissions": "admission_id",
    "diagnoses": "diagnosis_id",
    "outcomes": "admission_id",
    "ward_capacity": "ward_id || '|' || strftime(record_date, '%Y-%m-%d')",
    "workforce": "workforce_record_id",
}


def _whole_row(table: str) -> str:
    return "row(" + ", ".join(f'"{f.name}"' for f in SOURCE_SCHEMAS[table].fields) + ")"


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS occurrences,
       count(DISTINCT {_whole_row(t)}) AS distinct_rows
FROM {t} GROUP BY {k} HAVING count(*) > 1""" for t, k in _KEY_TEXT.items())

# (name, child, child key, parent, parent key, child's first column)
_RELATIONSHIPS = (
    ("admissions.patient_id -> patients.patient_id", "admissions", "patient_id", "patients", "patient_id",
     "admission_id"),
    ("diagnoses.admission_id -> admissions.admission_id", "diagnoses", "admission_id", "admissions", "admission_id",
     "diagnosis_id"),
    ("outcomes.admission_id -> admissions.admission_id", "outcomes", "admission_id", "admissions", "admission_id",
     "admission_id"),
    ("admissions.ward_id -> ward_capacity.ward_id", "admissions", "ward_id", "ward_capacity", "ward_id",
     "admission_id"),
    ("workforce.ward_id -> ward_capacity.ward_id", "workforce", "ward_id", "ward_capacity", "ward_id",
     "workforce_record_id"),
)

ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS relationship, c.{ck} AS child_key, CAST(c.{first} AS VARCHAR) AS child_identifier
FROM {child} c WHERE c.{ck} IS NOT NULL AND c.{ck} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)"""
    for name, child, ck, parent, pk, first in _RELATIONSHIPS)

LINKAGE_QUALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS relationship, count(*) AS total,
       count(*) FILTER (WHERE {ck} IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)) AS matched,
       count(*) - count(*) FILTER (WHERE {ck} IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)) AS unmatched,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(*) FILTER (
         WHERE {ck} IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)) / count(*), 6) END AS match_rate
FROM {child}""" for name, child, ck, parent, pk, _ in _RELATIONSHIPS)

TEMPORAL_ORDER_VIOLATIONS_SQL = """
SELECT o.admission_id, a.admission_datetime, o.discharge_datetime,
       CAST(trunc(epoch_us(o.discharge_datetime - a.admission_datetime) / 60000000.0) AS BIGINT) AS gap_minutes
FROM outcomes o JOIN admissions a ON o.admission_id = a.admission_id
WHERE o.discharge_datetime <= a.admission_datetime
"""

PRIMARY_DIAGNOSIS_CHECK_SQL = """
WITH ids AS (SELECT DISTINCT admission_id FROM admissions WHERE admission_id IS NOT NULL),
per AS (SELECT admission_id, count(*) FILTER (WHERE primary_diagnosis_flag) AS p, count(*) AS n
        FROM diagnoses GROUP BY admission_id)
SELECT ids.admission_id, coalesce(per.p, 0) AS primary_count, coalesce(per.n, 0) AS diagnosis_rows
FROM ids LEFT JOIN per ON ids.admission_id = per.admission_id
WHERE coalesce(per.p, 0) <> 1
"""

_PROFILE_TIME = {"admissions": "admission_datetime", "outcomes": "discharge_datetime",
                 "ward_capacity": "CAST(record_date AS TIMESTAMP)", "workforce": "CAST(record_date AS TIMESTAMP)"}

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS row_count, {len(SOURCE_SCHEMAS[t].fields)} AS column_count,
       {f"min({_PROFILE_TIME[t]})" if t in _PROFILE_TIME else "CAST(NULL AS TIMESTAMP)"} AS min_time,
       {f"max({_PROFILE_TIME[t]})" if t in _PROFILE_TIME else "CAST(NULL AS TIMESTAMP)"} AS max_time
FROM {t}""" for t in ("patients", "admissions", "diagnoses", "outcomes", "ward_capacity", "workforce",
                       "quality_issues"))

_EVENT_COLUMNS = ", ".join(f.name for f in SOURCE_SCHEMAS["prediction_events"].fields)

LOAD_EVENT_LOG_SQL = f"""
SELECT {_EVENT_COLUMNS}, count(*) AS copies,
       timestamp IS NULL OR latency_ms IS NULL OR isnan(latency_ms) OR latency_ms < 0 AS quarantined
FROM prediction_events GROUP BY ALL
"""

# Distinct readable events, counted once each.
_READABLE_EVENTS = f"""
ev AS (SELECT DISTINCT {_EVENT_COLUMNS} FROM prediction_events),
ok AS (SELECT * FROM ev WHERE NOT (timestamp IS NULL OR latency_ms IS NULL OR isnan(latency_ms) OR latency_ms < 0))
"""

def operational_sql(period: str, name: str) -> str:
    """Operational health of distinct readable events per period expression."""
    return f"""
WITH {_READABLE_EVENTS.strip()},
d AS (
  SELECT {period} AS {name}, count(*) AS events,
         count(*) FILTER (WHERE NOT coalesce(success, false)) AS errors,
         quantile_cont(latency_ms, 0.5) AS latency_p50, quantile_cont(latency_ms, 0.95) AS latency_p95,
         quantile_cont(latency_ms, 0.99) AS p99,
         count(*) FILTER (WHERE review_mode) AS review_mode_events,
         count(*) FILTER (WHERE registry_version IS NULL) AS unknown_version_events,
         count(*) FILTER (WHERE probability IS NULL) AS no_probability_events
  FROM ok GROUP BY 1)
SELECT {name}, events, errors, errors / events AS error_rate, latency_p50, latency_p95,
       CASE WHEN events >= 20 THEN p99 END AS latency_p99, review_mode_events, unknown_version_events,
       no_probability_events,
       CASE WHEN errors / events >= 0.05 THEN 'critical' WHEN errors / events >= 0.01 THEN 'warning'
            ELSE 'pass' END AS error_status,
       CASE WHEN latency_p95 >= 1000 THEN 'critical' WHEN latency_p95 >= 500 THEN 'warning'
            ELSE 'pass' END AS latency_status
FROM d
"""


OPERATIONAL_METRICS_SQL = operational_sql("CAST(timezone('UTC', timestamp) AS DATE)", "day")

STREAM_OPERATIONAL_SQL = f"""
WITH ev AS (SELECT DISTINCT {_EVENT_COLUMNS} FROM prediction_events
       WHERE timestamp IS NOT NULL AND latency_ms >= 0 AND NOT isnan(latency_ms)),
w AS (
  SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start, count(*) AS events,
         count(*) FILTER (WHERE NOT coalesce(success, false)) AS errors,
         quantile_cont(latency_ms, 0.95) AS latency_p95
  FROM ev GROUP BY 1)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, events, errors, errors / events AS error_rate,
       latency_p95
FROM w
"""


def _in(col: str, values) -> str:
    return f"{col} IN (" + ", ".join(f"'{v}'" for v in values) + ")"


def _outside(col: str, lo=None, hi=None) -> str:
    parts = [f"{col} IS NULL"] + ([f"{col} < {lo}"] if lo is not None else []) + (
        [f"{col} > {hi}"] if hi is not None else [])
    return "coalesce(" + " OR ".join(parts) + ", true)"


def _rules() -> dict[str, list[tuple[str, str, str]]]:
    from wardflow.operators.quality import VOCABULARY as V
    return {
        "patients": [
            ("age_out_of_range", "age", _outside("age", 18, 98)),
            ("missing_deprivation_decile", "deprivation_decile", "deprivation_decile IS NULL"),
            ("deprivation_decile_out_of_range", "deprivation_decile",
             "coalesce(deprivation_decile < 1 OR deprivation_decile > 10, false)"),
            ("invalid_sex", "sex", f"coalesce(NOT {_in('sex', V['sex'])}, true)"),
        ],
        "admissions": [
            ("news2_out_of_range", "initial_news2_score", _outside("initial_news2_score", 0, 20)),
            ("missing_mobility_status", "mobility_status", "mobility_status IS NULL"),
            ("invalid_mobility_status", "mobility_status",
             f"mobility_status IS NOT NULL AND NOT {_in('mobility_status', V['mobility_status'])}"),
            ("invalid_admission_type", "admission_type",
             f"coalesce(NOT {_in('admission_type', V['admission_type'])}, true)"),
        ],
        "diagnoses": [
            ("invalid_diagnosis_group", "diagnosis_group",
             f"coalesce(NOT {_in('diagnosis_group', V['diagnosis_group'])}, true)"),
            ("invalid_diagnosis_complexity", "diagnosis_complexity",
             f"coalesce(NOT {_in('diagnosis_complexity', V['diagnosis_complexity'])}, true)"),
        ],
        "ward_capacity": [
            ("staffed_beds_not_positive", "staffed_beds", "coalesce(staffed_beds <= 0, true)"),
            ("occupied_beds_over_capacity", "occupied_beds", "coalesce(occupied_beds > staffed_beds, true)"),
            ("negative_closed_beds", "closed_beds", _outside("closed_beds", 0)),
            ("negative_isolation_capacity", "isolation_capacity", _outside("isolation_capacity", 0)),
        ],
        "workforce": [
            ("invalid_registered_nurses", "registered_nurses", _outside("registered_nurses", 0)),
            ("invalid_support_workers", "support_workers", _outside("support_workers", 0)),
            ("invalid_medical_staff", "medical_staff", _outside("medical_staff", 0)),
            ("negative_agency_hours", "agency_hours", _outside("agency_hours", 0)),
            ("vacancy_rate_out_of_range", "vacancy_rate", _outside("vacancy_rate", 0, 1)),
        ],
        "outcomes": [
            ("discharge_not_after_admission", "discharge_datetime",
             "coalesce(discharge_datetime <= admitted, true)"),
            ("length_of_stay_below_one", "length_of_stay_days", _outside("length_of_stay_days", 1)),
            ("inconsistent_long_stay_flag", "long_stay_flag",
             "coalesce(long_stay_flag <> (length_of_stay_days >= 7), true)"),
        ],
    }


_OUTCOMES_WITH_ADMISSION = """(
  SELECT o.*, a.admission_datetime AS admitted FROM outcomes o
  LEFT JOIN (SELECT admission_id, admission_datetime FROM (SELECT *, row_number() OVER () AS pos FROM admissions)
             WHERE admission_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY pos) = 1) a
    ON o.admission_id = a.admission_id)"""

RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, '{rule}' AS rule, {_KEY_TEXT[t]} AS record_identifier, '{col}' AS column_name "
    f"FROM {_OUTCOMES_WITH_ADMISSION if t == 'outcomes' else t} WHERE {cond}"
    for t, rules in _rules().items() for rule, col, cond in rules)

# Seeded defect picks over clean patients (valid decile, first copy per id), seed 42, rate 0.02 per rule.
INJECT_DEFECTS_SQL = """
WITH clean AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS pos FROM patients)
  WHERE patient_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY pos) = 1),
c AS (SELECT patient_id FROM clean WHERE deprivation_decile BETWEEN 1 AND 10),
k AS (SELECT greatest(1, round(0.02 * count(*)))::BIGINT AS k FROM c),
h AS (
  SELECT r.rule, c.patient_id, sha256('42|' || r.rule || '|' || c.patient_id) AS hh
  FROM c CROSS JOIN (VALUES ('null_decile'), ('duplicate_row'), ('age_out_of_range')) r(rule))
SELECT rule, patient_id FROM h
QUALIFY row_number() OVER (PARTITION BY rule ORDER BY hh, patient_id) <= (SELECT k FROM k)
"""
