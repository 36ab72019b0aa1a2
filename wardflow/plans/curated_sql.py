"""Reference SQL (DuckDB dialect) for the curated-database jobs.

Each constant states, over views named after the source tables, what the job
of the same name in :mod:`wardflow.plans.curated` returns.  Tests run both
and compare.  Source order is the scan order of each view
(``row_number() OVER ()``).
"""

# Ledger keys, first copies and the curated chain, shared by several statements.
CURATED_CTES = """
p1 AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS pos FROM patients)
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (
    SELECT record_identifier FROM quality_issues
    WHERE issue_type = 'duplicate_patient' AND record_identifier IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY pos) = 1),
a1 AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS pos FROM admissions)
  WHERE admission_id IS NOT NULL AND admission_id NOT IN (
    SELECT record_identifier FROM quality_issues
    WHERE issue_type = 'duplicate_admission' AND record_identifier IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY pos) = 1),
trusted AS (
  SELECT a1.admission_id, a1.patient_id, a1.admission_datetime, a1.admission_type,
         a1.source_of_admission, a1.ward_id, a1.initial_news2_score, a1.mobility_status,
         p1.age, p1.sex, p1.postcode_region, p1.deprivation_decile, p1.comorbidity_count,
         p1.previous_admissions_12m
  FROM a1 JOIN p1 ON a1.patient_id = p1.patient_id),
dsum AS (
  SELECT d.admission_id,
         max(CASE WHEN d.primary_diagnosis_flag THEN d.diagnosis_group END) AS primary_diagnosis_group,
         max(CASE WHEN d.primary_diagnosis_flag THEN d.diagnosis_complexity END) AS primary_diagnosis_complexity,
         count(*) AS diagnosis_count,
         count(*) FILTER (WHERE NOT coalesce(d.primary_diagnosis_flag, false)) AS secondary_diagnosis_count,
         bool_or(coalesce(d.diagnosis_id IN (
           SELECT record_identifier FROM quality_issues
           WHERE dataset = 'diagnoses' AND record_identifier IS NOT NULL), false)) AS any_untrusted
  FROM diagnoses d
  WHERE d.admission_id IS NOT NULL AND d.diagnosis_id NOT IN (
    SELECT record_identifier FROM quality_issues
    WHERE issue_type = 'orphan_diagnosis' AND record_identifier IS NOT NULL)
  GROUP BY d.admission_id),
daily AS (
  SELECT c.ward_id, c.record_date,
         c.ward_id || '|' || strftime(c.record_date, '%Y-%m-%d') AS context_key,
         w.workforce_record_id, c.staffed_beds, c.occupied_beds, c.closed_beds,
         c.isolation_capacity, w.registered_nurses, w.support_workers, w.medical_staff,
         w.agency_hours,
         CASE WHEN coalesce(w.workforce_record_id IN (
           SELECT record_identifier FROM quality_issues
           WHERE issue_type = 'vacancy_rate_out_of_range' AND record_identifier IS NOT NULL), false)
           THEN NULL ELSE w.vacancy_rate END AS vacancy_rate,
         CASE WHEN c.staffed_beds <> 0 THEN c.occupied_beds::DOUBLE / c.staffed_beds END AS occupancy_rate,
         CASE WHEN c.staffed_beds <> 0
           THEN (w.registered_nurses + w.support_workers + w.medical_staff)::DOUBLE / c.staffed_beds
         END AS staff_to_bed_ratio,
         CASE WHEN coalesce((c.ward_id || '|' || strftime(c.record_date, '%Y-%m-%d')) IN (
           SELECT record_identifier FROM quality_issues
           WHERE dataset = 'ward_capacity' AND record_identifier IS NOT NULL), false)
           THEN 'accepted_operational_exception' ELSE 'trusted' END AS capacity_status
  FROM ward_capacity c JOIN workforce w ON c.ward_id = w.ward_id AND c.record_date = w.record_date),
actx AS (
  SELECT t.admission_id, t.ward_id, CAST(t.admission_datetime AS DATE) AS context_date,
         CASE WHEN m.ward_id IS NOT NULL THEN 'exact_date' ELSE 'unmatched' END AS match_type,
         m.ward_id IS NOT NULL AS context_available,
         m.occupancy_rate, m.staff_to_bed_ratio, m.vacancy_rate
  FROM trusted t LEFT JOIN (
    SELECT * FROM daily WHERE ward_id IS NOT NULL AND record_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ward_id, record_date ORDER BY workforce_record_id) = 1) m
  ON t.ward_id = m.ward_id AND CAST(t.admission_datetime AS DATE) = m.record_date),
o1 AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS pos FROM outcomes)
  WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY pos) = 1),
ms AS (
  SELECT t.admission_id, t.patient_id, t.admission_datetime, t.age, t.sex, t.postcode_region,
         t.deprivation_decile, t.comorbidity_count, t.previous_admissions_12m, t.admission_type,
         t.source_of_admission, t.mobility_status, t.initial_news2_score, t.ward_id,
         s.primary_diagnosis_group, s.primary_diagnosis_complexity, s.diagnosis_count,
         s.secondary_diagnosis_count, c.occupancy_rate, c.staff_to_bed_ratio, c.context_available,
         o.length_of_stay_days, o.long_stay_flag,
         CASE WHEN o.length_of_stay_days IS NOT NULL THEN o.length_of_stay_days >= 7 END AS target,
         hour(t.admission_datetime) AS admission_hour,
         CASE WHEN s.admission_id IS NULL THEN 'no_diagnosis_summary'
              WHEN o.admission_id IS NULL THEN 'no_outcome'
              WHEN NOT coalesce(c.context_available, false) THEN 'no_ward_context'
              ELSE 'eligible' END AS source_eligibility,
         'v1' AS dataset_version, 'build-0001' AS build_id
  FROM trusted t
  LEFT JOIN dsum s ON t.admission_id = s.admission_id
  LEFT JOIN actx c ON t.admission_id = c.admission_id
  LEFT JOIN o1 o ON t.admission_id = o.admission_id),
el0 AS (
  SELECT ms.*, count(*) OVER (PARTITION BY admission_id) AS copies FROM ms),
el AS (
  SELECT el0.*, list_filter([
      CASE WHEN source_eligibility <> 'eligible' THEN source_eligibility END,
      CASE WHEN target IS NULL THEN 'missing_target' END,
      CASE WHEN NOT coalesce(context_available, false) THEN 'missing_context' END,
      CASE WHEN copies > 1 THEN 'duplicate_admission_id' END], lambda x: x IS NOT NULL) AS r
  FROM el0),
assessed AS (
  SELECT el.*, len(r) = 0 AS eligible, r[1] AS first_reason, array_to_string(r, ';') AS reasons
  FROM el),
grp AS (
  SELECT patient_id, min(admission_datetime) AS first_ts, count(*) AS n
  FROM assessed WHERE eligible GROUP BY patient_id),
grp_c AS (
  SELECT *, coalesce(sum(n) OVER (ORDER BY first_ts, patient_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS c,
         row_number() OVER (ORDER BY first_ts, patient_id) AS rn,
         count(*) OVER () AS groups, sum(n) OVER () AS total
  FROM grp),
grp_s AS (
  SELECT *, CASE WHEN c < total * 0.6 THEN 'train' WHEN c < total * 0.8 THEN 'validation'
                 ELSE 'test' END AS split0
  FROM grp_c),
grp_f AS (
  SELECT patient_id, CASE WHEN (SELECT count(DISTINCT split0) FROM grp_s) < 3 THEN
           CASE WHEN rn = groups - 1 THEN 'validation' WHEN rn = groups THEN 'test' ELSE split0 END
         ELSE split0 END AS split
  FROM grp_s),
gsplit AS (
  SELECT a.admission_id, a.patient_id, a.admission_datetime, g.split, a.target
  FROM assessed a JOIN grp_f g ON a.patient_id = g.patient_id WHERE a.eligible)
"""


def _with(body: str, more: str = "") -> str:
    ctes = CURATED_CTES.strip() + ("," + more.rstrip() if more else "")
    return "WITH " + ctes + "\n" + body


QUALITY_ISSUE_LEDGER_SQL = """
SELECT issue_id, dataset, issue_type, record_identifier, "column" AS column_name, expected_rule,
       injected_value_summary, seed, intentional,
       CASE issue_type
         WHEN 'missing_deprivation_decile' THEN 'keep_and_flag'
         WHEN 'missing_mobility_status' THEN 'keep_and_flag'
         WHEN 'duplicate_patient' THEN 'quarantine_all_copies'
         WHEN 'duplicate_admission' THEN 'quarantine_all_copies'
         WHEN 'orphan_diagnosis' THEN 'quarantine'
         WHEN 'inconsistent_long_stay_flag' THEN 'recompute_governed_label'
         WHEN 'occupied_beds_over_capacity' THEN 'accept_operational_exception'
         WHEN 'vacancy_rate_out_of_range' THEN 'null_metric_keep_row'
       END AS treatment,
       coalesce(issue_type IN ('duplicate_patient', 'duplicate_admission', 'orphan_diagnosis',
                               'vacancy_rate_out_of_range'), false) AS quarantined
FROM quality_issues
"""

QUARANTINED_RECORDS_SQL = """
SELECT dataset, record_identifier, issue_type, count(*) AS ledger_rows
FROM quality_issues
WHERE issue_type IN ('duplicate_patient', 'duplicate_admission', 'orphan_diagnosis',
                     'vacancy_rate_out_of_range') AND record_identifier IS NOT NULL
GROUP BY dataset, record_identifier, issue_type
"""

STAGED_ADMISSIONS_SQL = """
SELECT admission_id, patient_id, admission_datetime, CAST(admission_datetime AS DATE) AS admission_date,
       admission_type, source_of_admission, ward_id, initial_news2_score, mobility_status,
       CASE WHEN coalesce(admission_id IN (SELECT record_identifier FROM quality_issues
                                          WHERE dataset = 'admissions' AND record_identifier IS NOT NULL), false)
            THEN 'intentional_quality_fixture' ELSE 'trusted' END AS quality_status
FROM admissions
"""

GOVERNED_OUTCOMES_SQL = """
SELECT admission_id, discharge_datetime, length_of_stay_days, long_stay_flag, readmission_30d,
       discharge_destination,
       CASE WHEN length_of_stay_days IS NOT NULL THEN length_of_stay_days >= 7 END AS governed_long_stay,
       CASE WHEN long_stay_flag IS NOT NULL AND length_of_stay_days IS NOT NULL
            THEN long_stay_flag <> (length_of_stay_days >= 7) END AS flag_mismatch,
       CASE WHEN coalesce(admission_id IN (SELECT record_identifier FROM quality_issues
                                          WHERE dataset = 'outcomes' AND record_identifier IS NOT NULL), false)
            THEN 'governed_recalculation_applied' ELSE 'trusted' END AS quality_status
FROM outcomes
"""

TRUSTED_PATIENT_ADMISSIONS_SQL = _with("SELECT * FROM trusted")
ADMISSION_DIAGNOSIS_SUMMARY_SQL = _with("SELECT * FROM dsum")
DAILY_WARD_CONTEXT_SQL = _with("SELECT * FROM daily")
ADMISSION_WARD_CONTEXT_SQL = _with("SELECT * FROM actx")
MODEL_SOURCE_VIEW_SQL = _with("SELECT * FROM ms")
ADMISSION_ELIGIBILITY_SQL = _with(
    "SELECT admission_id, patient_id, eligible, first_reason, reasons FROM assessed")
EXCLUSION_SUMMARY_SQL = _with("""
SELECT NULL::VARCHAR AS reason, count(*) AS rows, count(*) FILTER (WHERE eligible) AS eligible_rows,
       count(*) FILTER (WHERE NOT eligible) AS excluded_rows,
       count(*) FILTER (WHERE list_contains(r, 'duplicate_admission_id')) AS duplicate_rows
FROM assessed
UNION ALL
SELECT first_reason, count(*), 0, count(*),
       count(*) FILTER (WHERE list_contains(r, 'duplicate_admission_id'))
FROM assessed WHERE NOT eligible GROUP BY first_reason
""")
SPLIT_GROUPED_TEMPORAL_SQL = _with("SELECT admission_id, patient_id, admission_datetime, split FROM gsplit")
SPLIT_ROW_TEMPORAL_SQL = _with("""
SELECT admission_id, admission_datetime, position,
       CASE WHEN position < t THEN 'train' WHEN position < v THEN 'validation' ELSE 'test' END AS split
FROM rs, cut2
""", more="""
rs AS (
  SELECT admission_id, admission_datetime,
         row_number() OVER (ORDER BY admission_datetime, admission_id) - 1 AS position,
         count(*) OVER () AS n
  FROM assessed WHERE eligible),
cut AS (SELECT greatest(1, floor(n * 0.6))::BIGINT AS t, n FROM rs LIMIT 1),
cut2 AS (SELECT t, least(greatest(t + 1, floor(n * 0.8)::BIGINT), n - 1) AS v FROM cut)
""")
SPLIT_SUMMARY_SQL = _with("""
SELECT split, count(*) AS rows, count(DISTINCT patient_id) AS patients,
       count(*) FILTER (WHERE target) AS positives,
       round(count(*) FILTER (WHERE target) / count(*), 6) AS positive_rate,
       min(admission_datetime) AS first_admission, max(admission_datetime) AS last_admission
FROM gsplit GROUP BY split
""")
SPLIT_OVERLAP_SQL = _with("""
SELECT 'patient' AS entity, count(*) FILTER (WHERE k > 1) AS overlapping
FROM (SELECT patient_id, count(DISTINCT split) AS k FROM gsplit WHERE patient_id IS NOT NULL GROUP BY patient_id)
UNION ALL
SELECT 'admission', count(*) FILTER (WHERE k > 1)
FROM (SELECT admission_id, count(DISTINCT split) AS k FROM gsplit WHERE admission_id IS NOT NULL GROUP BY admission_id)
""")

TEMPORAL_FEATURES_SQL = """
SELECT admission_id, hour(admission_datetime) AS admission_hour,
       dayname(admission_datetime) AS admission_day_of_week,
       isodow(admission_datetime) >= 6 AS weekend_admission,
       month(admission_datetime) AS admission_month,
       CASE WHEN month(admission_datetime) IN (12, 1, 2) THEN 'winter'
            WHEN month(admission_datetime) IN (3, 4, 5) THEN 'spring'
            WHEN month(admission_datetime) IN (6, 7, 8) THEN 'summer'
            WHEN month(admission_datetime) IN (9, 10, 11) THEN 'autumn' END AS admission_season
FROM admissions
"""

WARD_LONG_STAY_PRESSURE_SQL = _with("""
SELECT c.ward_id, c.month, c.admissions, c.labelled, c.long_stay_rate, d.mean_occupancy, d.mean_staffing
FROM counts c LEFT JOIN days d ON c.ward_id = d.ward_id AND c.month = d.month
""", more="""
counts AS (
  SELECT t.ward_id, strftime(t.admission_datetime, '%Y-%m') AS month, count(*) AS admissions,
         count(o.length_of_stay_days) AS labelled,
         avg(CASE WHEN o.length_of_stay_days IS NOT NULL
                  THEN (o.length_of_stay_days >= 7)::INT END) AS long_stay_rate
  FROM trusted t LEFT JOIN o1 o ON t.admission_id = o.admission_id
  GROUP BY 1, 2),
days AS (
  SELECT ward_id, strftime(context_date, '%Y-%m') AS month, avg(occupancy_rate) AS mean_occupancy,
         avg(staff_to_bed_ratio) AS mean_staffing
  FROM (SELECT DISTINCT ward_id, context_date, occupancy_rate, staff_to_bed_ratio
        FROM actx WHERE context_available)
  GROUP BY 1, 2)
""")

# Eligible model-source keys of the build against a rebuild whose ledger keeps
# only intentional issues.
_INTENTIONAL_CTES = CURATED_CTES.replace("FROM quality_issues", "FROM (SELECT * FROM quality_issues WHERE intentional)")
COMPARE_POPULATIONS_SQL = (
    "WITH left_keys AS (WITH " + CURATED_CTES.strip()
    + "\nSELECT DISTINCT admission_id FROM ms WHERE source_eligibility = 'eligible'),\n"
    + "right_keys AS (WITH " + _INTENTIONAL_CTES.strip()
    + "\nSELECT DISTINCT admission_id FROM ms WHERE source_eligibility = 'eligible')\n"
    + "SELECT admission_id, 'left_only' AS side FROM (SELECT * FROM left_keys EXCEPT SELECT * FROM right_keys)\n"
    + "UNION ALL\n"
    + "SELECT admission_id, 'right_only' FROM (SELECT * FROM right_keys EXCEPT SELECT * FROM left_keys)\n")

TRACED_ADMISSIONS_SQL = _with("""
SELECT r.admission_id, r.copy,
       CASE WHEN r.admission_id IN (SELECT record_identifier FROM quality_issues
                                    WHERE issue_type = 'duplicate_admission') THEN 'admission_quarantined'
            WHEN r.copy > 1 THEN 'repeated'
            WHEN r.patient_id IN (SELECT record_identifier FROM quality_issues
                                  WHERE issue_type = 'duplicate_patient') THEN 'patient_quarantined'
            WHEN r.patient_id NOT IN (SELECT patient_id FROM patients) THEN 'unknown_patient'
            ELSE coalesce(a.first_reason, g.split) END AS fate
FROM records r LEFT JOIN assessed a ON a.admission_id = r.admission_id
LEFT JOIN gsplit g ON g.admission_id = r.admission_id
""", more="""
records AS (
  SELECT admission_id, patient_id, row_number() OVER (PARTITION BY admission_id ORDER BY pos) AS copy
  FROM (SELECT *, row_number() OVER () AS pos FROM admissions))
""")
