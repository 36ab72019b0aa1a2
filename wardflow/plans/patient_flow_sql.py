"""Reference SQL of the patient flow jobs: plain joins of every stay with its days and its patient's other stays."""

from wardflow.plans.curated_sql import CURATED_CTES

STAYS_CTES = "WITH " + CURATED_CTES.strip() + """,
stays AS (
  SELECT t.*, o.discharge_datetime AS d, o.length_of_stay_days AS days, o.admission_id IS NOT NULL AS gone
  FROM trusted t LEFT JOIN o1 o ON t.admission_id = o.admission_id),
score AS (
  SELECT admission_id, probability FROM window_scores WHERE probability IS NOT NULL AND NOT isnan(probability)
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY scored_at, model_version, probability) = 1)
"""

WARD_BED_OUTLOOK_SQL = STAYS_CTES + """
SELECT c.ward_id, c.record_date, count(s.admission_id) AS inpatients,
       count(*) FILTER (WHERE s.admission_id IS NOT NULL AND NOT s.gone) AS undischarged,
       count(p.probability) AS scored_inpatients, coalesce(sum(p.probability), 0) AS expected_long_stays,
       count(*) FILTER (WHERE CAST(s.admission_datetime AS DATE) + 7 <= c.record_date) AS long_stayers,
       any_value(c.staffed_beds) - any_value(c.occupied_beds) AS free_beds
FROM ward_capacity c
LEFT JOIN stays s ON s.ward_id = c.ward_id AND s.admission_datetime < c.record_date + INTERVAL 1 DAY
  AND (NOT s.gone OR (s.d >= c.record_date + INTERVAL 1 DAY AND s.d > s.admission_datetime))
LEFT JOIN score p ON p.admission_id = s.admission_id
GROUP BY c.ward_id, c.record_date
"""

PATIENT_HISTORY_SQL = STAYS_CTES + """
SELECT a.admission_id, a.patient_id,
       count(*) FILTER (WHERE b.admission_datetime >= a.admission_datetime - INTERVAL 365 DAY) AS prior_admissions_12m,
       count(*) FILTER (WHERE b.d <= a.admission_datetime AND b.days >= 7) AS prior_long_stays,
       CAST(floor(date_diff('microsecond', max(b.d) FILTER (WHERE b.d <= a.admission_datetime), a.admission_datetime)
                  / 86400e6) AS BIGINT) AS days_since_discharge,
       any_value(a.previous_admissions_12m) AS recorded_admissions_12m
FROM stays a LEFT JOIN stays b ON b.patient_id = a.patient_id AND b.admission_datetime < a.admission_datetime
GROUP BY a.admission_id, a.patient_id, a.admission_datetime
"""

LENGTH_OF_STAY_CURVE_SQL = STAYS_CTES + """,
known AS (
  SELECT g.primary_diagnosis_group, coalesce(s.d <= TIMESTAMP '2026-01-01', false) AS ended,
         CASE WHEN s.d <= TIMESTAMP '2026-01-01' THEN s.days
              ELSE CAST(floor(date_diff('microsecond', s.admission_datetime, TIMESTAMP '2026-01-01') / 86400e6) AS INT)
         END AS day
  FROM stays s LEFT JOIN dsum g ON g.admission_id = s.admission_id
  WHERE s.admission_datetime < TIMESTAMP '2026-01-01'),
days AS (
  SELECT DISTINCT primary_diagnosis_group, day FROM known WHERE ended AND day >= 1),
counts AS (
  SELECT d.primary_diagnosis_group, d.day, count(*) AS at_risk,
         count(*) FILTER (WHERE k.ended AND k.day = d.day) AS discharged
  FROM days d JOIN known k ON k.primary_diagnosis_group IS NOT DISTINCT FROM d.primary_diagnosis_group
    AND k.day >= d.day
  GROUP BY 1, 2)
SELECT c.primary_diagnosis_group, c.day, c.at_risk, c.discharged,
       (SELECT product(1 - e.discharged / e.at_risk) FROM counts e
        WHERE e.primary_diagnosis_group IS NOT DISTINCT FROM c.primary_diagnosis_group AND e.day <= c.day)
         AS still_in_share
FROM counts c
"""

DAILY_REVIEW_LIST_SQL = STAYS_CTES + """,
candidates AS (
  SELECT c.ward_id, c.record_date, s.admission_id, w.probability,
         date_diff('day', CAST(s.admission_datetime AS DATE), c.record_date) AS days_in
  FROM ward_capacity c
  JOIN stays s ON s.ward_id = c.ward_id AND s.admission_datetime < c.record_date + INTERVAL 1 DAY
    AND (NOT s.gone OR (s.d >= c.record_date + INTERVAL 1 DAY AND s.d > s.admission_datetime))
    AND CAST(s.admission_datetime AS DATE) + 7 > c.record_date
  JOIN window_scores w ON w.admission_id = s.admission_id AND w.probability IS NOT NULL AND NOT isnan(w.probability)
    AND timezone('UTC', w.scored_at) < c.record_date + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY c.ward_id, c.record_date, s.admission_id
                             ORDER BY w.scored_at DESC, w.model_version, w.probability) = 1)
SELECT ward_id, record_date,
       row_number() OVER (PARTITION BY ward_id, record_date ORDER BY probability DESC, admission_id) AS position,
       admission_id, probability, days_in
FROM candidates QUALIFY position <= 5
"""
