"""Each drift scenario trips the check it targets, on a copy of one window
compared with the unchanged 2024 baseline."""

import pytest
from pyspark.sql import functions as F

from wardflow.operators import drift
from wardflow.plans.monitoring import CATEGORICAL, NUMERIC, WINDOW_COLUMNS, MonitoringRun, perturb


@pytest.fixture(scope="module")
def run(spark, sf001):
    return MonitoringRun(spark, sf001)


@pytest.fixture(scope="module")
def window(run):
    # The baseline months themselves, so that without a scenario nothing drifts.
    return run.baseline_rows.withColumn("window_id", F.lit("probe"))


def _worst(df):
    ranks = {"pass": 0, "insufficient_evidence": 1, "warning": 2, "critical": 3}
    return max((ranks[r["status"]] for r in df.select("status").collect()), default=0)


def test_no_scenario_means_no_drift(run, window):
    w = perturb(window, None)
    assert _worst(drift.numeric_drift(w, run.baseline_rows, run.numeric_reference, NUMERIC)) == 0
    assert _worst(drift.categorical_drift(w, run.baseline_rows, CATEGORICAL)) == 0
    assert _worst(drift.prediction_drift(w, run.baseline_rows)) == 0


def test_age_shift_trips_numeric_drift(run, window):
    out = drift.numeric_drift(perturb(window, "age_shift"), run.baseline_rows, run.numeric_reference, NUMERIC)
    assert out.where((F.col("feature") == "age") & F.col("status").isin("warning", "critical")).count() == 1


def test_score_shift_trips_prediction_drift(run, window):
    assert _worst(drift.prediction_drift(perturb(window, "score_shift"), run.baseline_rows)) >= 2


def test_force_region_trips_categorical_drift(run, window):
    out = drift.categorical_drift(perturb(window, "force_region"), run.baseline_rows, CATEGORICAL)
    assert out.where((F.col("feature") == "postcode_region") & (F.col("status") != "pass")).count() == 1


def test_null_age_trips_missingness(run, window):
    ref = run.baseline().select("feature", "missing_rate")
    out = drift.missingness_drift(perturb(window, "null_age"), ref, NUMERIC + CATEGORICAL, 1.0)
    assert out.where((F.col("feature") == "age") & (F.col("status") == "critical")).count() == 1


def test_flip_labels_trips_performance(run, window):
    perf, _ = drift.performance_and_calibration(perturb(window, "flip_labels"), run.baseline_rows)
    assert _worst(perf) >= 2


def test_drop_column_trips_schema(run, window):
    dropped = perturb(window.select(*WINDOW_COLUMNS), "drop_column")
    rows = drift.schema_drift(window.select(*WINDOW_COLUMNS).schema, dropped.schema)
    assert ("age", "missing") in [(c, issue) for c, issue, _ in rows]
    assert any(status == "critical" for _, _, status in rows)
