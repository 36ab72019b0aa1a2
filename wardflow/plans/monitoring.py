"""Monitoring jobs: monthly windows of logged scores, the 2024 baseline, the
drift sections, operational health of the serving log, alerts and the
per-window review decision."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.columns import SEVERITY_RANK, severity_rank, utc_wall_clock, worst_status
from wardflow.operators import drift
from wardflow.operators.ordering import global_position
from wardflow.plans.curated import CuratedBuild
from wardflow.plans.evaluation import first_scores
from wardflow.sources.sinks import checkpointed, new_run_dir, path_exists, shared_root, stored, write_evidence
from wardflow.sources.tables import first_per_key, read_source

NUMERIC = ("age", "initial_news2_score", "deprivation_decile", "occupancy_rate", "probability")
CATEGORICAL = ("postcode_region", "admission_type", "primary_diagnosis_group")
MONITORED = NUMERIC + CATEGORICAL
# The columns that every monitored window must have, in this order.
WINDOW_SCHEMA = T.StructType([
    T.StructField("admission_id", T.StringType()), T.StructField("window_id", T.StringType()),
    T.StructField("model_version", T.StringType()), T.StructField("probability", T.DoubleType()),
    T.StructField("label", T.BooleanType()), T.StructField("age", T.IntegerType()),
    T.StructField("initial_news2_score", T.IntegerType()), T.StructField("deprivation_decile", T.IntegerType()),
    T.StructField("occupancy_rate", T.DoubleType()), T.StructField("postcode_region", T.StringType()),
    T.StructField("admission_type", T.StringType()), T.StructField("primary_diagnosis_group", T.StringType())])
WINDOW_COLUMNS = tuple(WINDOW_SCHEMA.fieldNames())
SPLIT_COLUMNS = ("scored_at", "patient_id")
MIN_BASELINE_ROWS = 50


def assemble_window_from(scores: DataFrame, model_source: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Scored admissions with predictors and (where known) the governed label.

    Keeps ``scored_at`` and ``patient_id`` beside the window columns for
    retraining splits."""
    s = first_scores(scores).withColumn("window_id", F.date_format(utc_wall_clock("scored_at"), "yyyy-MM"))
    ms = model_source.select("admission_id", "patient_id", "age", "initial_news2_score", "deprivation_decile",
                             "occupancy_rate", "postcode_region", "admission_type", "primary_diagnosis_group")
    oc = first_per_key(outcomes, ["admission_id"]).select(
        "admission_id", F.when(F.col("length_of_stay_days").isNotNull(), F.col("length_of_stay_days") >= 7)
        .alias("label"))
    return s.join(ms, "admission_id", "inner").join(oc, "admission_id", "left").select(
        *WINDOW_COLUMNS, *SPLIT_COLUMNS)


class MonitoringRun:
    """One monitoring run over the windows of a data directory, or over ``windows`` where given.

    They are compared with the windows of ``baseline_year``, or with the rows of ``baseline``.

    Each section is computed once and written under the run folder; status,
    alerts and decisions are derived from the written rows.
    """

    def __init__(self, spark: SparkSession, data_dir: str, baseline_year: str = "2024",
                 windows: DataFrame | None = None, baseline: DataFrame | None = None):
        self.spark, self.data_dir, self.baseline_year = spark, data_dir, baseline_year
        self._windows, self._baseline = windows, baseline

    @cached_property
    def run_dir(self) -> str:
        return new_run_dir(self.spark, "monitoring")

    @cached_property
    def window_plan(self) -> DataFrame:
        """The windows as a plan; no row is read for it."""
        if self._windows is not None:
            return self._windows
        b = CuratedBuild(self.spark, self.data_dir)
        return assemble_window_from(read_source(self.spark, self.data_dir, "window_scores"), b.model_source,
                                    read_source(self.spark, self.data_dir, "outcomes", True))

    @cached_property
    def windows(self) -> DataFrame:
        return checkpointed(self.window_plan)

    @cached_property
    def baseline_rows(self) -> DataFrame:
        if self._baseline is not None:
            return self._baseline
        b = self.windows.where(F.col("window_id").startswith(self.baseline_year + "-"))
        n = b.count()
        if n < MIN_BASELINE_ROWS:
            raise ValueError(f"baseline window has {n} rows, fewer than {MIN_BASELINE_ROWS}")
        return b

    @cached_property
    def numeric_reference(self) -> DataFrame:
        return stored(drift.numeric_baseline(self.baseline_rows, NUMERIC), "monitoring_reference")

    @cached_property
    def categorical_reference(self) -> DataFrame:
        return drift.categorical_baseline(self.baseline_rows, CATEGORICAL)

    def baseline(self) -> DataFrame:
        num = self.numeric_reference.select(
            "feature", "kind", "missing_rate", "mean", "median", "std", "edges",
            F.lit(None).cast("array<string>").alias("levels"), F.lit(None).cast("array<double>").alias("shares"))
        cat = self.categorical_reference.select(
            "feature", "kind", "missing_rate", *[F.lit(None).cast("double").alias(c) for c in ("mean", "median", "std")],
            F.lit(None).cast("array<double>").alias("edges"), "levels", "shares")
        return num.unionByName(cat)

    def schema(self, actual: DataFrame | None = None) -> DataFrame:
        """The declared window columns against those of ``actual`` (default: this run's windows)."""
        got = actual if actual is not None else self.window_plan.drop(*SPLIT_COLUMNS)
        return self.spark.createDataFrame(drift.schema_drift(WINDOW_SCHEMA, got.schema),
                                          "column_name string, issue string, status string")

    def missingness(self, features: Sequence[str] = MONITORED) -> DataFrame:
        complete = F.lit(True)
        for f in features:
            complete = complete & F.col(f).isNotNull()
        base_complete = self.baseline_rows.agg(F.avg(complete.cast("double"))).first()[0]
        ref = self.baseline().select("feature", "missing_rate")
        return drift.missingness_drift(self.windows, ref, features, float(base_complete))

    def numeric(self) -> DataFrame:
        return drift.numeric_drift(self.windows, self.baseline_rows, self.numeric_reference, NUMERIC)

    def categorical(self) -> DataFrame:
        return drift.categorical_drift(self.windows, self.baseline_rows, CATEGORICAL)

    def prediction(self) -> DataFrame:
        return drift.prediction_drift(self.windows, self.baseline_rows)

    @cached_property
    def performance_and_calibration(self) -> tuple[DataFrame, DataFrame]:
        return drift.performance_and_calibration(self.windows, self.baseline_rows)

    def operational(self) -> DataFrame:
        events = operational_events(self.spark, self.data_dir).withColumn(
            "window_id", F.date_format(utc_wall_clock("timestamp"), "yyyy-MM"))
        return drift.operational_metrics(events, ["window_id"]).withColumn(
            "status", worst_status(F.col("error_status"), F.col("latency_status")))

    @cached_property
    def sections(self) -> dict[str, DataFrame]:
        """Rows of every section as written.  Windows with a critical schema
        fault have the schema section only: the others need the declared columns."""
        schema = self.schema()
        found = {"schema": schema}
        if schema.where(F.col("status") == "critical").isEmpty():
            perf, cal = self.performance_and_calibration
            found |= {"missingness": self.missingness(), "numeric": self.numeric(), "categorical": self.categorical(),
                      "prediction": self.prediction(), "performance": perf, "calibration": cal,
                      "operational": self.operational()}
        return write_evidence(found, f"{self.run_dir}/sections")

    @cached_property
    def section_status(self) -> DataFrame:
        """Worst status of every section per window."""
        ids = self.windows.select("window_id").distinct()
        out = None
        for name, rows in self.sections.items():
            worst = F.max(severity_rank("status")).alias("_r")
            if name == "schema":  # one schema holds for all windows
                found = ids.crossJoin(F.broadcast(rows.agg(worst)))
            else:
                found = ids.join(rows.groupBy("window_id").agg(worst), "window_id", "left")
            # A window without labels has no row in the sections that need them.
            absent = "insufficient_evidence" if name in ("performance", "calibration") else "pass"
            part = found.select("window_id", F.lit(name).alias("section"),
                                F.coalesce(_rank_to_status(F.col("_r")), F.lit(absent)).alias("status"))
            out = part if out is None else out.unionByName(part)
        return write_evidence({"status": out}, self.run_dir)["status"]

    @cached_property
    def decisions(self) -> DataFrame:
        return write_evidence({"decisions": review_decisions(self.section_status)}, self.run_dir)["decisions"]


def review_decisions(section_status: DataFrame) -> DataFrame:
    """Counts of critical and warning sections per window and what its reviewer should do."""
    agg = section_status.groupBy("window_id").agg(
        F.count_if(F.col("status") == "critical").cast("int").alias("critical_sections"),
        F.count_if(F.col("status") == "warning").cast("int").alias("warning_sections"),
        F.max(F.when(F.col("section") == "schema", F.col("status"))).alias("_schema"),
        F.max(F.when(F.col("section") == "performance", F.col("status"))).alias("_perf"))
    decision = (F.when(F.col("_schema") == "critical", "invalid_window")
                .when(F.col("critical_sections") > 0, "review_required")
                .when(F.col("warning_sections") > 0, "review_recommended")
                .when(F.col("_perf") == "insufficient_evidence", "insufficient_evidence").otherwise("pass"))
    return agg.select("window_id", "critical_sections", "warning_sections", decision.alias("decision"))


def _rank_to_status(rank):
    names = {v: k for k, v in SEVERITY_RANK.items()}
    expr = None
    for r, n in names.items():
        expr = F.when(rank == r, n) if expr is None else expr.when(rank == r, n)
    return expr


def alerts_from_sections(sections: DataFrame) -> DataFrame:
    """One alert per distinct (window, section, severity) at warning or critical."""
    raised = sections.where(F.col("status").isin("warning", "critical")).select(
        "window_id", "section", F.col("status").alias("severity")).distinct()
    alert_id = F.substring(F.sha2(F.concat_ws("|", "window_id", "section", "severity"), 256), 1, 12)
    return raised.select(alert_id.alias("alert_id"), "window_id", "section", "severity")


def operational_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, readable events of the serving log."""
    return drift.load_event_log(read_source(spark, data_dir, "prediction_events")).where(~F.col("quarantined"))


def assemble_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return MonitoringRun(spark, data_dir).windows.select(*WINDOW_COLUMNS)


def monitoring_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return MonitoringRun(spark, data_dir).baseline()


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return MonitoringRun(spark, data_dir).schema()


def missingness_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return MonitoringRun(spark, data_dir).missingness()


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return MonitoringRun(spark, data_dir).numeric()


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return MonitoringRun(spark, data_dir).categorical()


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return MonitoringRun(spark, data_dir).prediction()


def performance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return MonitoringRun(spark, data_dir).performance_and_calibration[0]


def calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return MonitoringRun(spark, data_dir).performance_and_calibration[1]


def monitor_window(spark: SparkSession, data_dir: str, baseline_dir: str | None = None) -> DataFrame:
    """Decision per window.  Each section's rows, the de-duplicated alerts and
    the decisions are written under a fresh run folder; the baseline is written
    once to ``baseline_dir`` (default: a folder of this data in the shared folder) and
    kept on later runs."""
    run = MonitoringRun(spark, data_dir)
    write_evidence({"alerts": alerts_from_sections(run.section_status)}, run.run_dir)
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    baseline_dir = baseline_dir or f"{shared_root(spark)}/monitoring_baseline/{folder}"
    if not path_exists(spark, baseline_dir):
        run.baseline().write.mode("errorifexists").parquet(baseline_dir)
    return run.decisions


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts_from_sections(MonitoringRun(spark, data_dir).section_status)


def load_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readable and quarantined events to folders of their own."""
    return stored(drift.load_event_log(read_source(spark, data_dir, "prediction_events")), "events",
                  apart_by="quarantined")


def operational_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    events = operational_events(spark, data_dir).withColumn("day", F.to_date(utc_wall_clock("timestamp")))
    return drift.operational_metrics(events, ["day"])


# Drift scenarios for testing that each check trips.
SCENARIOS = ("age_shift", "score_shift", "null_age", "force_region", "flip_labels", "drop_column")


def perturb(window: DataFrame, scenario: str | None) -> DataFrame:
    """A drifted copy of a window; ``None`` returns it unchanged."""
    if scenario is None:
        return window
    if scenario == "age_shift":
        return window.withColumn("age", F.col("age") + 20)
    if scenario == "score_shift":
        return window.withColumn("probability", F.least(F.col("probability") + 0.25, F.lit(1.0)))
    if scenario == "null_age":
        ranked = global_position(window, ["admission_id"], name="_pos")
        return ranked.withColumn("age", F.when(F.col("_pos") % 3 == 2, F.lit(None).cast("int"))
                                 .otherwise(F.col("age"))).drop("_pos")
    if scenario == "force_region":
        return window.withColumn("postcode_region", F.lit("NR-EAST"))
    if scenario == "flip_labels":
        return window.withColumn("label", ~F.col("label"))
    if scenario == "drop_column":
        return window.drop(NUMERIC[0])
    raise ValueError(f"unknown scenario {scenario}")


def perturb_window(spark: SparkSession, data_dir: str, scenario: str = "age_shift") -> DataFrame:
    out = perturb(MonitoringRun(spark, data_dir).windows, scenario)
    cols = [c if c in out.columns else F.lit(None).cast("int").alias(c)
            for c in ("admission_id", "window_id", "probability", "label", "age", "postcode_region")]
    return out.select(*cols)
