"""Reference SQL (DuckDB dialect) for the monitoring-window, retraining,
late-outcome, view-serving and score-drift stream jobs, over views named
after the source tables."""

from wardflow.plans.curated_sql import CURATED_CTES

# Monthly windows: first valid score per admission joined to the model source,
# with the label of the first outcomes row where one exists.
WINDOW_CTES = CURATED_CTES.strip() + """,
wsf AS (
  SELECT * FROM window_scores
  WHERE admission_id IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY scored_at, model_version, probability) = 1),
oc1 AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS opos FROM outcomes)
  WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY opos) = 1),
win AS (
  SELECT wsf.admission_id, strftime(timezone('UTC', wsf.scored_at), '%Y-%m') AS window_id, wsf.model_version,
         wsf.probability, oc1.length_of_stay_days >= 7 AS label, ms.age, ms.initial_news2_score,
         ms.deprivation_decile, ms.occupancy_rate, ms.postcode_region, ms.admission_type,
         ms.primary_diagnosis_group, wsf.scored_at, ms.patient_id
  FROM wsf JOIN ms ON wsf.admission_id = ms.admission_id
  LEFT JOIN oc1 ON wsf.admission_id = oc1.admission_id),
lab AS (SELECT * FROM win WHERE label IS NOT NULL),
lab_n AS (
  SELECT *, row_number() OVER (PARTITION BY window_id ORDER BY scored_at, admission_id) - 1 AS pos,
         count(*) OVER (PARTITION BY window_id) AS n
  FROM lab),
early AS (
  SELECT DISTINCT window_id, patient_id FROM lab_n WHERE pos < greatest(1, floor(n * 7 / 10))),
rsplit AS (
  SELECT l.*, CASE WHEN e.patient_id IS NOT NULL THEN 'train' ELSE 'validation' END AS split
  FROM lab l LEFT JOIN early e ON l.window_id = e.window_id AND l.patient_id IS NOT DISTINCT FROM e.patient_id),
tmeans AS (
  SELECT window_id, avg(age) AS m_age, avg(initial_news2_score) AS m_news2,
         avg(deprivation_decile) AS m_dep, avg(occupancy_rate) AS m_occ
  FROM rsplit WHERE split = 'train' GROUP BY window_id)
"""

ASSEMBLE_WINDOW_SQL = "WITH " + WINDOW_CTES + """
SELECT admission_id, window_id, model_version, probability, label, age, initial_news2_score, deprivation_decile,
       occupancy_rate, postcode_region, admission_type, primary_diagnosis_group
FROM win
"""

SPLIT_RETRAINING_SQL = "WITH " + WINDOW_CTES + """
SELECT admission_id, patient_id, split FROM rsplit
"""

ALIGN_AND_MEAN_IMPUTE_SQL = "WITH " + WINDOW_CTES + """
SELECT r.admission_id, r.split,
       coalesce(CAST(r.age AS DOUBLE), t.m_age, 0.0) AS age,
       coalesce(CAST(r.initial_news2_score AS DOUBLE), t.m_news2, 0.0) AS initial_news2_score,
       coalesce(CAST(r.deprivation_decile AS DOUBLE), t.m_dep, 0.0) AS deprivation_decile,
       coalesce(r.occupancy_rate, t.m_occ, 0.0) AS occupancy_rate,
       CAST(0.0 AS DOUBLE) AS prior_score
FROM rsplit r LEFT JOIN tmeans t ON r.window_id = t.window_id
"""

SUBGROUP_PREVALENCE_SQL = "WITH " + WINDOW_CTES + """,
psex AS (
  SELECT patient_id, sex FROM (SELECT *, row_number() OVER () AS ppos FROM patients)
  WHERE patient_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ppos) = 1),
long AS (
  SELECT l.window_id, l.label, 'sex' AS dimension, coalesce(s.sex, 'missing') AS group_value
  FROM lab l LEFT JOIN psex s ON l.patient_id = s.patient_id
  UNION ALL
  SELECT window_id, label, 'age_band',
         CASE WHEN age IS NULL OR age < 18 OR age > 98 THEN 'missing' WHEN age < 50 THEN '<50'
              WHEN age < 70 THEN '50-69' ELSE '70+' END FROM lab
  UNION ALL
  SELECT window_id, label, 'deprivation_band',
         CASE WHEN deprivation_decile BETWEEN 1 AND 3 THEN '1-3' WHEN deprivation_decile BETWEEN 4 AND 7 THEN '4-7'
              WHEN deprivation_decile BETWEEN 8 AND 10 THEN '8-10' ELSE 'missing' END FROM lab)
SELECT window_id, dimension, group_value, count(*) AS rows, avg(CAST(label AS DOUBLE)) AS prevalence,
       count(*) < 5 AS review_required
FROM long GROUP BY ALL
"""

MERGE_LATE_OUTCOMES_SQL = """
SELECT admission_id, discharge_datetime, length_of_stay_days,
       CASE WHEN length_of_stay_days IS NOT NULL THEN length_of_stay_days >= 7 END AS governed_long_stay
FROM (SELECT *, row_number() OVER () AS pos FROM outcomes)
WHERE admission_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY pos) = 1
"""

QUERY_VIEW_SQL = "WITH " + CURATED_CTES.strip() + """
SELECT admission_id, source_eligibility, target FROM ms ORDER BY admission_id LIMIT 100
"""

_EVENT_COLUMNS = ("request_id, timestamp, model_name, registry_version, candidate_identifier, model_family, "
                  "probability, prediction, risk_band, latency_ms, review_mode, input_schema_fingerprint, success, "
                  "error_code")
_BIN = ("CASE WHEN probability >= 0.9 THEN 9 ELSE CAST(floor(probability * 10) AS INTEGER) END")

STREAM_PREDICTION_DRIFT_SQL = f"""
WITH ev AS (SELECT DISTINCT {_EVENT_COLUMNS} FROM prediction_events),
ok AS (
  SELECT timestamp, probability, {_BIN} AS bin FROM ev
  WHERE timestamp IS NOT NULL AND success AND probability IS NOT NULL AND NOT isnan(probability)),
base AS (
  SELECT bin, count(*) / (SELECT count(*) FROM ok WHERE year(timezone('UTC', timestamp)) = 2024) AS e
  FROM ok WHERE year(timezone('UTC', timestamp)) = 2024 GROUP BY bin),
bins AS (SELECT range AS bin FROM range(10)),
w AS (
  SELECT time_bucket(INTERVAL 1 DAY, timestamp) AS window_start, count(*) AS events, avg(probability) AS mean_p
  FROM ok GROUP BY 1),
wb AS (SELECT time_bucket(INTERVAL 1 DAY, timestamp) AS window_start, bin, count(*) AS a_n FROM ok GROUP BY 1, 2),
grid AS (
  SELECT w.window_start, w.events, w.mean_p, bins.bin,
         greatest(coalesce(wb.a_n, 0) / w.events, 1e-8) AS a, greatest(coalesce(base.e, 0), 1e-8) AS e
  FROM w CROSS JOIN bins
  LEFT JOIN wb ON wb.window_start = w.window_start AND wb.bin = bins.bin
  LEFT JOIN base ON base.bin = bins.bin),
p AS (SELECT window_start, any_value(events) AS events, any_value(mean_p) AS mean_probability,
             sum((a - e) * ln(a / e)) AS psi FROM grid GROUP BY window_start)
SELECT window_start, events, mean_probability, psi,
       CASE WHEN psi >= 0.25 THEN 'critical' WHEN psi >= 0.10 THEN 'warning' ELSE 'pass' END AS status
FROM p
"""

_SCORE_BIN = ("CASE WHEN probability >= 0.9 THEN 9 WHEN probability >= 0.8 THEN 8 WHEN probability >= 0.7 THEN 7 "
              "WHEN probability >= 0.6 THEN 6 WHEN probability >= 0.5 THEN 5 WHEN probability >= 0.4 THEN 4 "
              "WHEN probability >= 0.3 THEN 3 WHEN probability >= 0.2 THEN 2 WHEN probability >= 0.1 THEN 1 ELSE 0 END")


def _grade(x: str, warning: float, critical: float) -> str:
    return f"CASE WHEN {x} >= {critical} THEN 3 WHEN {x} >= {warning} THEN 2 ELSE 0 END"


PREDICTION_DRIFT_SQL = "WITH " + WINDOW_CTES + f""",
wb AS (SELECT *, {_SCORE_BIN} AS bin FROM win),
base AS (SELECT * FROM wb WHERE window_id LIKE '2024-%'),
bstat AS (SELECT count(*) AS e_total, avg(probability) AS b_mean, avg((probability >= 0.5)::INT) AS b_pos FROM base),
bbins AS (SELECT bin, count(*) AS e_n FROM base GROUP BY bin),
wstat AS (
  SELECT window_id, count(*) AS rows, avg(probability) AS w_mean, avg((probability >= 0.5)::INT) AS w_pos,
         count(*) FILTER (WHERE probability < 0.4) AS low,
         count(*) FILTER (WHERE probability >= 0.4 AND probability < 0.75) AS medium,
         count(*) FILTER (WHERE probability >= 0.75) AS high
  FROM wb GROUP BY window_id),
wbins AS (SELECT window_id, bin, count(*) AS a_n FROM wb GROUP BY window_id, bin),
grid AS (
  SELECT s.window_id, b.range AS bin,
         greatest(coalesce(wbins.a_n, 0) / s.rows, 1e-8) AS a,
         greatest(coalesce(bbins.e_n, 0) / (SELECT e_total FROM bstat), 1e-8) AS e
  FROM wstat s CROSS JOIN range(10) b
  LEFT JOIN wbins ON wbins.window_id = s.window_id AND wbins.bin = b.range
  LEFT JOIN bbins ON bbins.bin = b.range),
psi AS (SELECT window_id, sum((a - e) * ln(a / e)) AS psi FROM grid GROUP BY window_id),
out AS (
  SELECT s.window_id, s.rows, p.psi, abs(s.w_mean - b.b_mean) AS mean_shift, abs(s.w_pos - b.b_pos) AS pos_shift,
         s.low, s.medium, s.high
  FROM wstat s JOIN psi p ON s.window_id = p.window_id CROSS JOIN bstat b)
SELECT window_id, rows, psi, mean_shift, pos_shift AS positive_rate_shift, low, medium, high,
       CASE greatest({_grade('psi', 0.10, 0.25)}, {_grade('mean_shift', 0.05, 0.15)},
                     {_grade('pos_shift', 0.05, 0.15)})
         WHEN 3 THEN 'critical' WHEN 2 THEN 'warning' ELSE 'pass' END AS status
FROM out
"""

_MONITORED = ("age", "initial_news2_score", "deprivation_decile", "occupancy_rate", "probability",
              "postcode_region", "admission_type", "primary_diagnosis_group")
_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in _MONITORED)

MISSINGNESS_DRIFT_SQL = "WITH " + WINDOW_CTES + """,
long AS (""" + "\n  UNION ALL ".join(
    f"SELECT window_id, '{c}' AS feature, {c} IS NULL AS missing FROM win" for c in _MONITORED) + """),
brate AS (SELECT feature, avg(missing::INT) AS b FROM long WHERE window_id LIKE '2024-%' GROUP BY feature),
wrate AS (SELECT window_id, feature, avg(missing::INT) AS rate FROM long GROUP BY window_id, feature),
bcomplete AS (SELECT avg((""" + _ALL_PRESENT + """)::INT) AS b FROM win WHERE window_id LIKE '2024-%'),
per AS (
  SELECT w.window_id, w.feature, w.rate, w.rate - b.b AS change, (w.rate - b.b) / greatest(b.b, 1e-8) AS rel
  FROM wrate w JOIN brate b ON w.feature = b.feature),
comp AS (
  SELECT window_id, avg((""" + _ALL_PRESENT + """)::INT) AS rate FROM win GROUP BY window_id)
SELECT window_id, feature, rate, change, rel AS relative_change,
       CASE WHEN change >= 0.15 THEN 'critical' WHEN change >= 0.05 THEN 'warning' ELSE 'pass' END AS status
FROM per
UNION ALL
SELECT c.window_id, '__complete_rows__', c.rate, c.rate - b.b, (c.rate - b.b) / greatest(b.b, 1e-8),
       CASE WHEN b.b - c.rate >= 0.15 THEN 'critical' WHEN b.b - c.rate >= 0.05 THEN 'warning' ELSE 'pass' END
FROM comp c CROSS JOIN bcomplete b
"""

_CATEGORICAL = ("postcode_region", "admission_type", "primary_diagnosis_group")

CATEGORICAL_DRIFT_SQL = "WITH " + WINDOW_CTES + """,
clong AS (""" + "\n  UNION ALL ".join(
    f"SELECT window_id, '{c}' AS feature, coalesce({c}, '__null__') AS level FROM win" for c in _CATEGORICAL) + """),
bshare AS (
  SELECT feature, level, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS e
  FROM clong WHERE window_id LIKE '2024-%' GROUP BY feature, level),
wshare AS (
  SELECT window_id, feature, level, count(*) / sum(count(*)) OVER (PARTITION BY window_id, feature) AS a
  FROM clong GROUP BY window_id, feature, level),
pairs AS (SELECT DISTINCT window_id, feature FROM wshare),
levels AS (
  SELECT p.window_id, p.feature, b.level FROM pairs p JOIN bshare b ON p.feature = b.feature
  UNION SELECT window_id, feature, level FROM wshare),
j AS (
  SELECT l.window_id, l.feature, l.level, b.e AS e0, w.a AS a0,
         greatest(coalesce(b.e, 0), 1e-8) AS e, greatest(coalesce(w.a, 0), 1e-8) AS a
  FROM levels l
  LEFT JOIN wshare w ON w.window_id = l.window_id AND w.feature = l.feature AND w.level = l.level
  LEFT JOIN bshare b ON b.feature = l.feature AND b.level = l.level),
js AS (
  SELECT window_id, feature,
         sum(0.5 * e * log2(e / ((e + a) / 2)) + 0.5 * a * log2(a / ((e + a) / 2))) AS js,
         coalesce(list_sort(list(level) FILTER (WHERE e0 IS NULL AND a0 IS NOT NULL)), []) AS new_levels
  FROM j GROUP BY window_id, feature)
SELECT window_id, feature, js, new_levels,
       CASE WHEN js >= 0.20 THEN 'critical' WHEN js >= 0.10 THEN 'warning' ELSE 'pass' END AS status
FROM js
"""

_NUMERIC = ("age", "initial_news2_score", "deprivation_decile", "occupancy_rate", "probability")
_DECILES = "[" + ", ".join(f"{k / 10}" for k in range(11)) + "]"

MONITORING_BASELINE_SQL = "WITH " + WINDOW_CTES + """,
b AS (SELECT * FROM win WHERE window_id LIKE '2024-%'),
nlong AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS feature, CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS value FROM b"
    for c in _NUMERIC) + """),
nstat AS (
  SELECT feature, avg((value IS NULL)::INT) AS missing_rate, avg(value) AS mean,
         quantile_cont(value, 0.5) AS median, stddev_pop(value) AS std,
         list_sort(list_distinct(quantile_cont(value, """ + _DECILES + """))) AS q
  FROM nlong GROUP BY feature),
clong AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS value FROM b" for c in _CATEGORICAL) + """),
cshare AS (
  SELECT feature, coalesce(value, '__null__') AS level, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
  FROM clong GROUP BY feature, coalesce(value, '__null__')),
cstat AS (
  SELECT c.feature, m.missing_rate, list(c.level ORDER BY c.level, c.share) AS levels,
         list(c.share ORDER BY c.level, c.share) AS shares
  FROM cshare c JOIN (SELECT feature, avg((value IS NULL)::INT) AS missing_rate FROM clong GROUP BY feature) m
    ON c.feature = m.feature
  GROUP BY c.feature, m.missing_rate)
SELECT feature, 'numeric' AS kind, missing_rate, mean, median, std,
       CASE WHEN q IS NULL THEN NULL WHEN len(q) < 2 THEN [mean - 0.5, mean + 0.5] ELSE q END AS edges,
       CAST(NULL AS VARCHAR[]) AS levels, CAST(NULL AS DOUBLE[]) AS shares
FROM nstat
UNION ALL
SELECT feature, 'categorical', missing_rate, NULL, NULL, NULL, NULL, levels, shares FROM cstat
"""

# Labelled rows per window and the 2024 baseline as one more group.
_LABELLED_CTES = """,
lg AS (
  SELECT window_id AS g, admission_id, label, least(greatest(probability, 1e-6), 1 - 1e-6) AS p FROM lab
  UNION ALL
  SELECT '__baseline__', admission_id, label, least(greatest(probability, 1e-6), 1 - 1e-6) FROM lab
  WHERE window_id LIKE '2024-%'),
ps AS (SELECT g, p, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
       FROM lg GROUP BY g, p),
psr AS (
  SELECT *, coalesce(sum(pos) OVER w, 0) AS pos_before, coalesce(sum(neg) OVER w, 0) AS neg_before
  FROM ps WINDOW w AS (PARTITION BY g ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
rk AS (
  SELECT g, sum(pos) AS positives, sum(neg) AS negatives,
         sum(neg::DOUBLE * (pos_before + pos / 2.0)) AS auc_sum,
         sum(CASE WHEN pos > 0 THEN pos * (pos_before + pos)::DOUBLE / (pos_before + pos + neg_before + neg) END)
           AS ap_sum
  FROM psr GROUP BY g),
gm AS (
  SELECT l.g, count(*) AS labels, avg(power(l.p - l.label::INT, 2)) AS brier,
         abs(avg(l.label::INT) - avg(l.p)) AS gap,
         count(*) FILTER (WHERE l.p >= 0.5 AND l.label) AS tp, count(*) FILTER (WHERE l.p >= 0.5 AND NOT l.label) AS fp,
         count(*) FILTER (WHERE l.p < 0.5 AND NOT l.label) AS tn, count(*) FILTER (WHERE l.p < 0.5 AND l.label) AS fn
  FROM lg l GROUP BY l.g),
m AS (
  SELECT gm.*, rk.positives, rk.negatives,
         CASE WHEN rk.positives > 0 AND rk.negatives > 0 THEN rk.auc_sum / (rk.positives::DOUBLE * rk.negatives) END
           AS roc_auc,
         CASE WHEN rk.positives > 0 THEN coalesce(rk.ap_sum, 0) / rk.positives END AS average_precision,
         CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall,
         CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) ELSE 0.0 END AS specificity
  FROM gm JOIN rk ON gm.g = rk.g),
bm AS (SELECT * FROM m WHERE g = '__baseline__'),
wm AS (SELECT * FROM m WHERE g <> '__baseline__')
"""

PERFORMANCE_DRIFT_SQL = "WITH " + WINDOW_CTES + _LABELLED_CTES + f""",
d AS (
  SELECT w.g AS window_id, w.labels,
         w.labels < 30 OR w.positives < 5 OR w.negatives < 5 AS few,
         b.average_precision - w.average_precision AS ap_drop, b.roc_auc - w.roc_auc AS roc_auc_drop,
         b.recall - w.recall AS recall_drop, b.specificity - w.specificity AS specificity_drop,
         w.brier - b.brier AS brier_rise
  FROM wm w CROSS JOIN bm b)
SELECT window_id, labels, CASE WHEN NOT few THEN ap_drop END AS ap_drop,
       CASE WHEN NOT few THEN roc_auc_drop END AS roc_auc_drop, CASE WHEN NOT few THEN recall_drop END AS recall_drop,
       CASE WHEN NOT few THEN specificity_drop END AS specificity_drop,
       CASE WHEN NOT few THEN brier_rise END AS brier_rise,
       CASE WHEN few THEN 'insufficient_evidence' ELSE
         CASE greatest({_grade('ap_drop', 0.05, 0.15)}, {_grade('roc_auc_drop', 0.05, 0.15)},
                       {_grade('recall_drop', 0.05, 0.15)}, {_grade('specificity_drop', 0.05, 0.15)},
                       {_grade('brier_rise', 0.03, 0.08)})
           WHEN 3 THEN 'critical' WHEN 2 THEN 'warning' ELSE 'pass' END END AS status
FROM d
"""

_RELIABILITY_BIN = ("CASE WHEN p >= 0.8 THEN 4 WHEN p >= 0.6 THEN 3 WHEN p >= 0.4 THEN 2 WHEN p >= 0.2 THEN 1 "
                    "ELSE 0 END")

CALIBRATION_DRIFT_SQL = "WITH " + WINDOW_CTES + _LABELLED_CTES + f""",
rb AS (
  SELECT g, {_RELIABILITY_BIN} AS bin, count(*) AS n, avg(p) AS ms, avg(label::INT) AS obs
  FROM lg WHERE g <> '__baseline__' GROUP BY g, bin),
ece AS (SELECT g, sum(n * abs(obs - ms)) / sum(n) AS ece FROM rb GROUP BY g),
d AS (
  SELECT w.g AS window_id, w.labels, w.labels < 30 OR w.positives = 0 OR w.negatives = 0 AS thin,
         w.brier - b.brier AS brier_rise, w.gap - b.gap AS gap_rise, e.ece
  FROM wm w CROSS JOIN bm b JOIN ece e ON e.g = w.g)
SELECT window_id, labels, CASE WHEN NOT thin THEN brier_rise END AS brier_rise,
       CASE WHEN NOT thin THEN gap_rise END AS gap_rise, ece,
       CASE WHEN thin THEN 'insufficient_evidence' ELSE
         CASE greatest({_grade('brier_rise', 0.03, 0.08)}, {_grade('gap_rise', 0.03, 0.08)})
           WHEN 3 THEN 'critical' WHEN 2 THEN 'warning' ELSE 'pass' END END AS status
FROM d
"""

_PERCENTS = "[" + ", ".join(f"{k / 100}" for k in range(101)) + "]"


def _numeric_long(rows: str, key: str) -> str:
    return "\n  UNION ALL ".join(
        f"SELECT {key} AS window_id, '{c}' AS feature, {c}::DOUBLE AS value FROM {rows} "
        f"WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in _NUMERIC)


NUMERIC_DRIFT_SQL = "WITH " + WINDOW_CTES + """,
b AS (SELECT * FROM win WHERE window_id LIKE '2024-%'),
wl AS (""" + _numeric_long("win", "window_id") + """),
bl AS (""" + _numeric_long("b", "'__baseline__'") + """),
ref AS (
  SELECT feature, avg(value) AS b_mean, quantile_cont(value, 0.5) AS b_median, min(value) AS b_min,
         max(value) AS b_max, count(*) AS e_total,
         CASE WHEN len(list_distinct(quantile_cont(value, """ + _DECILES + """))) < 2
              THEN [avg(value) - 0.5, avg(value) + 0.5]
              ELSE list_sort(list_distinct(quantile_cont(value, """ + _DECILES + """))) END AS edges,
         quantile_cont(value, """ + _PERCENTS + """) AS bq
  FROM bl GROUP BY feature),
pairs AS (SELECT DISTINCT w.window_id, f.feature FROM win w CROSS JOIN (SELECT DISTINCT feature FROM ref) f),
wt AS (
  SELECT window_id, feature, count(*) AS a_total, avg(value) AS w_mean, quantile_cont(value, 0.5) AS w_median,
         quantile_cont(value, """ + _PERCENTS + """) AS wq
  FROM wl GROUP BY window_id, feature),
wbin AS (
  SELECT wl.window_id, wl.feature, len(list_filter(r.edges[2:len(r.edges) - 1], lambda e: e <= wl.value)) AS bin,
         count(*) AS a_n
  FROM wl JOIN ref r ON wl.feature = r.feature GROUP BY ALL),
bbin AS (
  SELECT bl.feature, len(list_filter(r.edges[2:len(r.edges) - 1], lambda e: e <= bl.value)) AS bin, count(*) AS e_n
  FROM bl JOIN ref r ON bl.feature = r.feature GROUP BY ALL),
grid AS (
  SELECT p.window_id, p.feature, x.bin FROM pairs p JOIN ref r ON p.feature = r.feature,
  LATERAL (SELECT range AS bin FROM range(len(r.edges) - 1)) x),
psi AS (
  SELECT g.window_id, g.feature,
         sum((greatest(coalesce(wb.a_n, 0) / t.a_total, 1e-8) - greatest(coalesce(bb.e_n, 0) / r.e_total, 1e-8))
             * ln(greatest(coalesce(wb.a_n, 0) / t.a_total, 1e-8)
                  / greatest(coalesce(bb.e_n, 0) / r.e_total, 1e-8))) AS psi
  FROM grid g JOIN wt t ON g.window_id = t.window_id AND g.feature = t.feature
  JOIN ref r ON g.feature = r.feature
  LEFT JOIN wbin wb ON wb.window_id = g.window_id AND wb.feature = g.feature AND wb.bin = g.bin
  LEFT JOIN bbin bb ON bb.feature = g.feature AND bb.bin = g.bin
  GROUP BY g.window_id, g.feature),
merged AS (
  SELECT window_id, feature, value, sum(e_n) AS e_n, sum(a_n) AS a_n FROM (
    SELECT p.window_id, p.feature, bl.value, 1 AS e_n, 0 AS a_n FROM pairs p JOIN bl ON p.feature = bl.feature
    UNION ALL SELECT window_id, feature, value, 0, 1 FROM wl) GROUP BY ALL),
cdf AS (
  SELECT window_id, feature, value,
         sum(e_n) OVER w AS ce, sum(a_n) OVER w AS ca
  FROM merged WINDOW w AS (PARTITION BY window_id, feature ORDER BY value
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ks AS (
  SELECT c.window_id, c.feature, max(abs(c.ce / r.e_total - c.ca / t.a_total)) AS ks
  FROM cdf c JOIN ref r ON c.feature = r.feature JOIN wt t ON c.window_id = t.window_id AND c.feature = t.feature
  GROUP BY c.window_id, c.feature),
o AS (
  SELECT p.window_id, p.feature, coalesce(t.a_total, 0) AS vals, s.psi, k.ks,
         list_avg(list_transform(range(101), lambda i: abs(t.wq[i + 1] - r.bq[i + 1])))
           / greatest(r.b_max - r.b_min, 1e-8) AS wass,
         t.w_mean - r.b_mean AS mean_shift, t.w_median - r.b_median AS median_shift
  FROM pairs p JOIN ref r ON p.feature = r.feature
  LEFT JOIN wt t ON p.window_id = t.window_id AND p.feature = t.feature
  LEFT JOIN psi s ON p.window_id = s.window_id AND p.feature = s.feature
  LEFT JOIN ks k ON p.window_id = k.window_id AND p.feature = k.feature)
SELECT window_id, feature, vals AS "values", psi, CASE WHEN vals > 0 THEN ks END AS ks, wass AS wasserstein,
       mean_shift, median_shift,
       CASE WHEN vals < 5 THEN 'insufficient_evidence' ELSE
         CASE greatest(""" + _grade("psi", 0.10, 0.25) + ", " + _grade("wass", 0.10, 0.25) + """)
           WHEN 3 THEN 'critical' WHEN 2 THEN 'warning' ELSE 'pass' END END AS status
FROM o
"""

_RANK = ("CASE status WHEN 'critical' THEN 3 WHEN 'warning' THEN 2 WHEN 'insufficient_evidence' THEN 1 "
         "ELSE 0 END")


def _sections_sql() -> str:
    """Worst status per (window, section) over all monitoring sections."""
    from wardflow.plans.quality_sql import operational_sql
    monthly = operational_sql("strftime(timezone('UTC', timestamp), '%Y-%m')", "window_id")
    parts = {"missingness": MISSINGNESS_DRIFT_SQL, "numeric": NUMERIC_DRIFT_SQL,
             "categorical": CATEGORICAL_DRIFT_SQL, "prediction": PREDICTION_DRIFT_SQL,
             "performance": PERFORMANCE_DRIFT_SQL, "calibration": CALIBRATION_DRIFT_SQL}
    rows = "\n  UNION ALL ".join(f"SELECT window_id, '{k}' AS section, {_RANK} AS r FROM ({v})"
                                 for k, v in parts.items())
    rows += f"""
  UNION ALL SELECT window_id, 'operational', greatest(
    CASE error_status WHEN 'critical' THEN 3 WHEN 'warning' THEN 2 ELSE 0 END,
    CASE latency_status WHEN 'critical' THEN 3 WHEN 'warning' THEN 2 ELSE 0 END) FROM ({monthly})"""
    names = ("schema", "missingness", "numeric", "categorical", "prediction", "performance", "calibration",
             "operational")
    return f"""
ids AS (SELECT DISTINCT window_id FROM ({ASSEMBLE_WINDOW_SQL})),
raw AS ({rows}),
grid AS (SELECT i.window_id, s.section FROM ids i CROSS JOIN (VALUES {", ".join(f"('{n}')" for n in names)})
         s(section)),
sec AS (
  SELECT g.window_id, g.section,
         coalesce(max(r.r), CASE WHEN g.section IN ('performance', 'calibration') THEN 1 ELSE 0 END) AS r
  FROM grid g LEFT JOIN raw r ON g.window_id = r.window_id AND g.section = r.section
  GROUP BY g.window_id, g.section)
"""


MONITOR_WINDOW_SQL = "WITH " + _sections_sql() + """
SELECT window_id, count(*) FILTER (WHERE r = 3)::INT AS critical_sections,
       count(*) FILTER (WHERE r = 2)::INT AS warning_sections,
       CASE WHEN max(CASE WHEN section = 'schema' THEN r END) = 3 THEN 'invalid_window'
            WHEN count(*) FILTER (WHERE r = 3) > 0 THEN 'review_required'
            WHEN count(*) FILTER (WHERE r = 2) > 0 THEN 'review_recommended'
            WHEN max(CASE WHEN section = 'performance' THEN r END) = 1 THEN 'insufficient_evidence'
            ELSE 'pass' END AS decision
FROM sec GROUP BY window_id
"""

DRIFT_ALERTS_SQL = "WITH " + _sections_sql() + """
SELECT substr(sha256(window_id || '|' || section || '|' || severity), 1, 12) AS alert_id, window_id, section,
       severity
FROM (SELECT DISTINCT window_id, section, CASE r WHEN 3 THEN 'critical' ELSE 'warning' END AS severity
      FROM sec WHERE r >= 2)
"""

RETRAINING_ELIGIBILITY_SQL = "WITH " + _sections_sql() + """,
dec AS (
  SELECT window_id,
         max(CASE WHEN section = 'schema' THEN r END) AS schema_r,
         max(CASE WHEN section = 'missingness' THEN r END) AS missing_r,
         count(*) FILTER (WHERE r >= 2) AS flagged,
         count(*) FILTER (WHERE r >= 2 AND section = 'performance') AS perf_flagged,
         CASE WHEN max(CASE WHEN section = 'schema' THEN r END) = 3 THEN 'invalid_window'
              WHEN count(*) FILTER (WHERE r = 3) > 0 THEN 'review_required'
              WHEN count(*) FILTER (WHERE r = 2) > 0 THEN 'review_recommended'
              WHEN max(CASE WHEN section = 'performance' THEN r END) = 1 THEN 'insufficient_evidence'
              ELSE 'pass' END AS decision
  FROM sec GROUP BY window_id),
lc AS (
  SELECT window_id, count(label) AS n, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
  FROM (""" + ASSEMBLE_WINDOW_SQL + """) GROUP BY window_id),
c AS (
  SELECT d.window_id,
         list_filter([CASE WHEN coalesce(l.n, 0) = 0 THEN 'no_labels' END,
                      CASE WHEN coalesce(l.n, 0) < 30 THEN 'few_labels' END,
                      CASE WHEN coalesce(l.pos, 0) < 5 OR coalesce(l.neg, 0) < 5 THEN 'few_per_class' END,
                      CASE WHEN d.schema_r <> 0 THEN 'schema' END,
                      CASE WHEN d.missing_r = 3 THEN 'quality' END,
                      CASE WHEN d.decision = 'pass' THEN 'no_review_needed' END,
                      CASE WHEN d.flagged > 0 AND d.flagged = d.perf_flagged THEN 'performance_only' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM dec d LEFT JOIN lc l ON d.window_id = l.window_id)
SELECT window_id,
       CASE WHEN list_has_any(reasons, ['no_labels', 'few_labels', 'few_per_class']) THEN 'insufficient_evidence'
            WHEN list_has_any(reasons, ['schema', 'quality']) THEN 'ineligible'
            WHEN list_has_any(reasons, ['no_review_needed', 'performance_only']) THEN 'defer'
            ELSE 'eligible' END AS eligibility,
       reasons
FROM c
"""

EXPLAIN_SCORE_SHIFT_SQL = "WITH " + WINDOW_CTES + """,
levels AS (
  SELECT window_id, probability AS p, 'admission_type' AS dimension, coalesce(admission_type, '__null__') AS level FROM win
  UNION ALL SELECT window_id, probability, 'postcode_region', coalesce(postcode_region, '__null__') FROM win
  UNION ALL SELECT window_id, probability, 'primary_diagnosis_group', coalesce(primary_diagnosis_group, '__null__')
  FROM win),
base AS (SELECT * FROM levels WHERE window_id LIKE '2024-%'),
b AS (SELECT avg(p) AS b FROM base),
cells AS (
  SELECT w.window_id, l.dimension, l.level,
         (SELECT count(*) FROM levels x WHERE x.window_id = w.window_id AND x.dimension = l.dimension AND x.level = l.level)
           / (SELECT count(*) FROM win x WHERE x.window_id = w.window_id) AS ws,
         (SELECT count(*) FROM base x WHERE x.dimension = l.dimension AND x.level = l.level)
           / (SELECT count(*) FROM win WHERE window_id LIKE '2024-%') AS bs,
         (SELECT avg(p) FROM levels x WHERE x.window_id = w.window_id AND x.dimension = l.dimension AND x.level = l.level) AS wm,
         (SELECT avg(p) FROM base x WHERE x.dimension = l.dimension AND x.level = l.level) AS bm
  FROM (SELECT DISTINCT window_id FROM win) w, (SELECT DISTINCT dimension, level FROM levels) l)
SELECT window_id, dimension, level, ws AS window_share, bs AS baseline_share, wm AS window_mean, bm AS baseline_mean,
       CASE WHEN bm IS NULL THEN ws * (wm - b) ELSE (ws - bs) * (bm - b) END AS mix_effect,
       coalesce(ws * (wm - bm), 0) AS score_effect
FROM cells, b WHERE ws > 0 OR bs > 0
"""
