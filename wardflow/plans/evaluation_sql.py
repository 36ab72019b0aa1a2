"""Reference SQL (DuckDB dialect) for the evaluation jobs in
:mod:`wardflow.plans.evaluation`, over views named after the source tables."""

from wardflow.plans.curated_sql import CURATED_CTES

# First valid score per admission and the first outcome with a stay length.
SCORED_CTES = """
ws AS (
  SELECT * FROM window_scores
  WHERE admission_id IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY scored_at, model_version, probability) = 1),
oc AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS pos FROM outcomes)
  WHERE admission_id IS NOT NULL AND length_of_stay_days IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY pos) = 1),
scored AS (
  SELECT ws.admission_id, ws.model_version, ws.scored_at, ws.probability,
         least(greatest(ws.probability, 1e-6), 1 - 1e-6) AS p, oc.length_of_stay_days >= 7 AS label
  FROM ws JOIN oc ON ws.admission_id = oc.admission_id),
cm AS (
  SELECT model_version,
         count(*) FILTER (WHERE p >= 0.5 AND label) AS tp, count(*) FILTER (WHERE p >= 0.5 AND NOT label) AS fp,
         count(*) FILTER (WHERE p < 0.5 AND NOT label) AS tn, count(*) FILTER (WHERE p < 0.5 AND label) AS fn
  FROM scored GROUP BY model_version),
per_score AS (
  SELECT model_version, p, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
  FROM scored GROUP BY model_version, p),
ranked AS (
  SELECT *, coalesce(sum(pos) OVER w, 0) AS pos_before, coalesce(sum(neg) OVER w, 0) AS neg_before
  FROM per_score
  WINDOW w AS (PARTITION BY model_version ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
rk AS (
  SELECT model_version, sum(pos) AS positives, sum(neg) AS negatives,
         sum(neg::DOUBLE * (pos_before + pos / 2.0)) AS auc_sum,
         sum(CASE WHEN pos > 0 THEN pos * (pos_before + pos)::DOUBLE / (pos_before + pos + neg_before + neg) END)
           AS ap_sum
  FROM ranked GROUP BY model_version)
"""


def _with(body: str, more: str = "") -> str:
    return "WITH " + SCORED_CTES.strip() + ("," + more.rstrip() if more else "") + "\n" + body


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) <> 0 THEN ({a})::DOUBLE / ({b}) ELSE 0.0 END"


BALANCED = f"""CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN ({_div('tp', 'tp + fn')} + {_div('tn', 'tn + fp')}) / 2
     WHEN tp + fn > 0 THEN {_div('tp', 'tp + fn')} WHEN tn + fp > 0 THEN {_div('tn', 'tn + fp')} ELSE 0.0 END"""

CONFUSION_METRICS_SQL = _with(f"""
SELECT model_version, tp, fp, tn, fn, {_div('tp + tn', 'tp + fp + tn + fn')} AS accuracy,
       {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall,
       {_div('tn', 'tn + fp')} AS specificity, {_div('2 * tp', '2 * tp + fp + fn')} AS f1,
       {_div('tn', 'tn + fn')} AS npv, {BALANCED} AS balanced_accuracy,
       {_div('tp + fp', 'tp + fp + tn + fn')} AS predicted_positive_rate, 5 * fn + fp AS cost
FROM cm
""")

ROC_AUC_SQL = _with("""
SELECT model_version, positives::BIGINT AS positives, negatives::BIGINT AS negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN auc_sum / (positives::DOUBLE * negatives) END AS roc_auc
FROM rk
""")

AVERAGE_PRECISION_SQL = _with("""
SELECT model_version, CASE WHEN positives > 0 THEN coalesce(ap_sum, 0) / positives END AS average_precision,
       positives::DOUBLE / (positives + negatives) AS prevalence,
       CASE WHEN positives > 0 THEN coalesce(ap_sum, 0) / positives END
         - positives::DOUBLE / (positives + negatives) AS lift
FROM rk
""")

PROBABILITY_LOSSES_SQL = _with("""
SELECT model_version, count(*) AS rows, avg(power(p - label::INT, 2)) AS brier,
       avg(-(label::INT * ln(least(greatest(p, 1e-8), 1 - 1e-8))
             + (1 - label::INT) * ln(1 - least(greatest(p, 1e-8), 1 - 1e-8)))) AS log_loss
FROM scored GROUP BY model_version
""")

RELIABILITY_CTE = """
binned AS (
  SELECT *, CASE WHEN p >= 0.8 THEN 4 WHEN p >= 0.6 THEN 3 WHEN p >= 0.4 THEN 2 WHEN p >= 0.2 THEN 1 ELSE 0 END AS bin
  FROM scored),
grid AS (
  SELECT m.model_version, b.bin, b.bin / 5 AS lower, (b.bin + 1) / 5 AS upper
  FROM (SELECT DISTINCT model_version FROM scored) m, (SELECT unnest(range(5)) AS bin) b),
rel AS (
  SELECT g.model_version, g.bin::INT AS bin, g.lower, g.upper, count(s.p) AS rows,
         coalesce(avg(s.p), 0.0) AS mean_score, coalesce(avg(s.label::INT), 0.0) AS observed_rate
  FROM grid g LEFT JOIN binned s ON g.model_version = s.model_version AND g.bin = s.bin
  GROUP BY g.model_version, g.bin, g.lower, g.upper)
"""

RELIABILITY_BINS_SQL = _with("SELECT * FROM rel", more=RELIABILITY_CTE)

CALIBRATION_ERROR_SQL = _with("""
SELECT model_version, CASE WHEN sum(rows) > 0 THEN sum(rows * abs(observed_rate - mean_score)) / sum(rows)
                           ELSE 0.0 END AS ece
FROM rel GROUP BY model_version
""", more=RELIABILITY_CTE)

CALIBRATION_LINE_SQL = _with("""
SELECT model_version,
       CASE WHEN min(label::INT) <> max(label::INT) THEN avg(label::INT - p) END AS intercept,
       CASE WHEN min(label::INT) <> max(label::INT) AND var_pop(p) > 0
            THEN covar_pop(p, label::INT) / var_pop(p) END AS slope
FROM scored GROUP BY model_version
""")

SWEEP_CTE = """
grid AS (SELECT round(0.10 + 0.05 * i, 10)::DOUBLE AS threshold FROM (SELECT unnest(range(17)) AS i)),
sw AS (
  SELECT s.model_version, g.threshold,
         count(*) FILTER (WHERE p >= threshold AND label) AS tp,
         count(*) FILTER (WHERE p >= threshold AND NOT label) AS fp,
         count(*) FILTER (WHERE p < threshold AND NOT label) AS tn,
         count(*) FILTER (WHERE p < threshold AND label) AS fn
  FROM scored s, grid g GROUP BY s.model_version, g.threshold),
sweep AS (
  SELECT model_version, threshold, tp, fp, tn, fn""" + f"""
         , {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall,
         {_div('tn', 'tn + fp')} AS specificity, {_div('2 * tp', '2 * tp + fp + fn')} AS f1,
         {BALANCED} AS balanced_accuracy, 5 * fn + fp AS cost
  FROM sw)
"""

THRESHOLD_SWEEP_SQL = _with("SELECT * FROM sweep", more=SWEEP_CTE)

SELECT_THRESHOLD_SQL = _with("""
SELECT model_version, threshold, precision, recall, cost, met AS met_recall FROM (
  SELECT *, bool_or(recall >= 0.8) OVER (PARTITION BY model_version) AS met FROM sweep)
WHERE recall >= 0.8 OR NOT met
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY precision DESC, cost, threshold) = 1
""", more=SWEEP_CTE)

SELECT_THRESHOLD_BY_COST_SQL = _with("""
SELECT m.model_version, coalesce(b.threshold, 0.5) AS threshold, b.threshold IS NOT NULL AS qualified
FROM (SELECT DISTINCT model_version FROM sweep) m
LEFT JOIN (SELECT model_version, threshold FROM sweep WHERE recall >= 0.7
           QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY cost, threshold) = 1) b
ON m.model_version = b.model_version
""", more=SWEEP_CTE)

SUBGROUP_CTE = """
fa AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS pos FROM admissions) WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY pos) = 1),
fp_ AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS pos FROM patients) WHERE patient_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY pos) = 1),
sp AS (
  SELECT s.*, pt.age, pt.sex, pt.deprivation_decile
  FROM scored s LEFT JOIN fa ON s.admission_id = fa.admission_id LEFT JOIN fp_ pt ON fa.patient_id = pt.patient_id),
long AS (
  SELECT model_version, p, label, 'sex' AS dimension, sex AS group_value FROM sp
  UNION ALL
  SELECT model_version, p, label, 'age_band',
         CASE WHEN age IS NULL OR age < 18 THEN 'missing' WHEN age <= 39 THEN '18-39' WHEN age <= 64 THEN '40-64'
              WHEN age <= 79 THEN '65-79' ELSE '80+' END FROM sp
  UNION ALL
  SELECT model_version, p, label, 'deprivation_band',
         CASE WHEN deprivation_decile BETWEEN 1 AND 3 THEN '1-3' WHEN deprivation_decile BETWEEN 4 AND 7 THEN '4-7'
              WHEN deprivation_decile BETWEEN 8 AND 10 THEN '8-10' ELSE 'missing' END FROM sp),
gc AS (
  SELECT model_version, dimension, group_value, count(*) AS rows,
         count(*) FILTER (WHERE p >= 0.5 AND label) AS tp, count(*) FILTER (WHERE p >= 0.5 AND NOT label) AS fp,
         count(*) FILTER (WHERE p < 0.5 AND NOT label) AS tn, count(*) FILTER (WHERE p < 0.5 AND label) AS fn,
         avg(label::INT) AS prevalence, avg(p) AS mean_score, avg(power(p - label::INT, 2)) AS brier
  FROM long GROUP BY model_version, dimension, group_value),
sg AS (
  SELECT model_version, dimension, group_value, rows, rows < 10 AS suppressed,""" + f"""
         CASE WHEN rows >= 10 THEN prevalence END AS prevalence,
         CASE WHEN rows >= 10 THEN mean_score END AS mean_score,
         CASE WHEN rows >= 10 THEN {_div('tp', 'tp + fn')} END AS recall,
         CASE WHEN rows >= 10 THEN {_div('tn', 'tn + fp')} END AS specificity,
         CASE WHEN rows >= 10 THEN {_div('tp', 'tp + fp')} END AS precision,
         CASE WHEN rows >= 10 THEN {_div('fp', 'fp + tn')} END AS fpr,
         CASE WHEN rows >= 10 THEN {_div('fn', 'fn + tp')} END AS fnr,
         CASE WHEN rows >= 10 THEN brier END AS brier
  FROM gc)
"""

SUBGROUP_METRICS_SQL = _with("SELECT * FROM sg", more=SUBGROUP_CTE)

SUBGROUP_DISPARITY_SQL = _with("""
SELECT model_version, dimension,
       CASE WHEN count(*) FILTER (WHERE NOT suppressed) >= 2
            THEN max(recall) FILTER (WHERE NOT suppressed) - min(recall) FILTER (WHERE NOT suppressed) END AS recall_gap,
       CASE WHEN count(*) FILTER (WHERE NOT suppressed) >= 2
            THEN max(fnr) FILTER (WHERE NOT suppressed) - min(fnr) FILTER (WHERE NOT suppressed) END AS fnr_gap,
       CASE WHEN count(*) FILTER (WHERE NOT suppressed) >= 2
            THEN max(brier) FILTER (WHERE NOT suppressed) - min(brier) FILTER (WHERE NOT suppressed) END AS brier_gap,
       count(*) FILTER (WHERE suppressed) AS suppressed_groups,
       count(*) FILTER (WHERE NOT suppressed) AS compared_groups
FROM sg GROUP BY model_version, dimension
""", more=SUBGROUP_CTE)

RANK_SCORE_SQL = "WITH " + CURATED_CTES.strip() + """
, sc AS (
  SELECT admission_id, (coalesce(age, 0) + 2 * coalesce(initial_news2_score, 0)
                        + coalesce(comorbidity_count, 0))::BIGINT AS s FROM trusted)
SELECT admission_id, s,
       least(greatest(0.15 + 0.75 * (row_number() OVER (ORDER BY s, admission_id))::DOUBLE / count(*) OVER (), 0.01),
             0.99) AS score
FROM sc
"""

BASELINE_MODELS_SQL = "WITH " + CURATED_CTES.strip() + """
, prev AS (SELECT coalesce(avg(target::INT), 0.0) AS v FROM gsplit WHERE split = 'train'),
models AS (
  SELECT 'prevalence' AS model, v AS score FROM prev
  UNION ALL SELECT 'majority', CASE WHEN v >= 0.5 THEN 1.0 ELSE 0.0 END FROM prev)
SELECT m.model, g.split, any_value(m.score)::DOUBLE AS score, count(*) AS rows,
       avg(power(m.score - g.target::INT, 2)) AS brier
FROM gsplit g, models m GROUP BY m.model, g.split
"""

RECOMMEND_MODEL_SQL = _with("""
SELECT model_version, acceptable,
       coalesce(near AND row_number() OVER (PARTITION BY near ORDER BY brier, average_precision DESC,
                                            model_version) = 1, false) AS recommended
FROM (
  SELECT *, acceptable AND average_precision >= max(CASE WHEN acceptable THEN average_precision END) OVER () - 0.02
           AS near
  FROM (
    SELECT m.model_version, m.recall >= 0.8 AND m.brier <= m.prevalence_brier AS acceptable, m.brier,
           m.average_precision
    FROM (
      SELECT s.model_version, avg(power(s.p - s.label::INT, 2)) AS brier,
             avg(power(pv.prev - s.label::INT, 2)) AS prevalence_brier,
             any_value(""" + _div("cm.tp", "cm.tp + cm.fn") + """) AS recall,
             any_value(CASE WHEN rk.positives > 0 THEN coalesce(rk.ap_sum, 0) / rk.positives END)
               AS average_precision
      FROM scored s
      JOIN (SELECT model_version, avg(label::INT) AS prev FROM scored GROUP BY model_version) pv
        ON s.model_version = pv.model_version
      JOIN cm ON s.model_version = cm.model_version
      JOIN rk ON s.model_version = rk.model_version
      GROUP BY s.model_version) m))
""")

# Validation (scored in 2024) and holdout (2025) metrics per model version.
HOLDOUT_CTES = """
hs AS (
  SELECT *, CASE year(timezone('UTC', scored_at)) WHEN 2024 THEN 'validation' WHEN 2025 THEN 'holdout' END AS split
  FROM scored),
hs2 AS (SELECT * FROM hs WHERE split IS NOT NULL),
hcm AS (
  SELECT model_version, split,
         count(*) FILTER (WHERE p >= 0.5 AND label) AS tp, count(*) FILTER (WHERE p >= 0.5 AND NOT label) AS fp,
         count(*) FILTER (WHERE p < 0.5 AND NOT label) AS tn, count(*) FILTER (WHERE p < 0.5 AND label) AS fn,
         avg(power(p - label::INT, 2)) AS brier
  FROM hs2 GROUP BY model_version, split),
hps AS (
  SELECT model_version, split, p, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
  FROM hs2 GROUP BY model_version, split, p),
hrk0 AS (
  SELECT *, coalesce(sum(pos) OVER w, 0) AS pos_before, coalesce(sum(neg) OVER w, 0) AS neg_before
  FROM hps
  WINDOW w AS (PARTITION BY model_version, split ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
hrk AS (
  SELECT model_version, split, sum(pos) AS positives, sum(neg) AS negatives,
         sum(neg::DOUBLE * (pos_before + pos / 2.0)) AS auc_sum,
         sum(CASE WHEN pos > 0 THEN pos * (pos_before + pos)::DOUBLE / (pos_before + pos + neg_before + neg) END)
           AS ap_sum
  FROM hrk0 GROUP BY model_version, split),
hm AS (
  SELECT c.model_version, c.split, c.brier,
         CASE WHEN r.positives > 0 AND r.negatives > 0 THEN r.auc_sum / (r.positives::DOUBLE * r.negatives) END
           AS roc_auc,
         CASE WHEN r.positives > 0 THEN coalesce(r.ap_sum, 0) / r.positives END AS average_precision,
         """ + _div("tp", "tp + fn") + """ AS recall, """ + _div("tn", "tn + fp") + """ AS specificity,
         """ + BALANCED + """ AS balanced_accuracy
  FROM hcm c JOIN hrk r ON c.model_version = r.model_version AND c.split = r.split)
"""

HOLDOUT_REVIEW_SQL = _with("""
SELECT v.model_version, v.roc_auc - h.roc_auc AS d_roc_auc,
       v.average_precision - h.average_precision AS d_average_precision, v.brier - h.brier AS d_brier,
       v.recall - h.recall AS d_recall,
       list_filter([CASE WHEN h.specificity < 0.5 THEN 'low_specificity' END,
                    CASE WHEN v.average_precision - h.average_precision > 0.15 THEN 'ap_drop' END,
                    CASE WHEN h.balanced_accuracy < 0.55 THEN 'low_balanced_accuracy' END,
                    CASE WHEN h.recall < 0.7 THEN 'low_recall' END], lambda x: x IS NOT NULL) AS flags,
       CASE WHEN h.recall < 0.7 AND h.balanced_accuracy < 0.55 THEN 'reject'
            WHEN h.specificity < 0.5 OR v.average_precision - h.average_precision > 0.15
                 OR h.balanced_accuracy < 0.55 OR h.recall < 0.7 THEN 'defer'
            ELSE 'approve_with_conditions' END AS verdict
FROM hm v JOIN hm h ON v.model_version = h.model_version AND v.split = 'validation' AND h.split = 'holdout'
""", more=HOLDOUT_CTES)

# Exemplars picked in reason order; an admission taken by an earlier reason is skipped.
EXEMPLAR_ROWS_SQL = _with("""
SELECT model_version, reason, admission_id, probability, label FROM (
  SELECT model_version, 'highest_risk' AS reason, admission_id, p AS probability, label FROM r1
  UNION ALL SELECT model_version, 'lowest_risk', admission_id, p, label FROM r2
  UNION ALL SELECT model_version, 'nearest_threshold', admission_id, p, label FROM r3
  UNION ALL SELECT model_version, 'first_false_positive', admission_id, p, label FROM r4
  UNION ALL SELECT model_version, 'first_false_negative', admission_id, p, label FROM r5)
""", more="""
r1 AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY p DESC, admission_id) = 1),
r2 AS (SELECT s.* FROM scored s WHERE s.admission_id NOT IN (SELECT admission_id FROM r1 WHERE r1.model_version = s.model_version)
       QUALIFY row_number() OVER (PARTITION BY s.model_version ORDER BY s.p, s.admission_id) = 1),
r3 AS (SELECT s.* FROM scored s
       WHERE s.admission_id NOT IN (SELECT admission_id FROM r1 WHERE r1.model_version = s.model_version
                                    UNION ALL SELECT admission_id FROM r2 WHERE r2.model_version = s.model_version)
       QUALIFY row_number() OVER (PARTITION BY s.model_version ORDER BY abs(s.p - 0.5), s.admission_id) = 1),
r4 AS (SELECT s.* FROM scored s
       WHERE s.p >= 0.5 AND NOT s.label
         AND s.admission_id NOT IN (SELECT admission_id FROM r1 WHERE r1.model_version = s.model_version
                                    UNION ALL SELECT admission_id FROM r2 WHERE r2.model_version = s.model_version
                                    UNION ALL SELECT admission_id FROM r3 WHERE r3.model_version = s.model_version)
       QUALIFY row_number() OVER (PARTITION BY s.model_version ORDER BY s.admission_id) = 1),
r5 AS (SELECT s.* FROM scored s
       WHERE s.p < 0.5 AND s.label
         AND s.admission_id NOT IN (SELECT admission_id FROM r1 WHERE r1.model_version = s.model_version
                                    UNION ALL SELECT admission_id FROM r2 WHERE r2.model_version = s.model_version
                                    UNION ALL SELECT admission_id FROM r3 WHERE r3.model_version = s.model_version
                                    UNION ALL SELECT admission_id FROM r4 WHERE r4.model_version = s.model_version)
       QUALIFY row_number() OVER (PARTITION BY s.model_version ORDER BY s.admission_id) = 1)
""")
