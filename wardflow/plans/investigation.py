"""Jobs for those who run the monitoring: a drill of its checks and the groups behind a shifted mean score."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.columns import severity_rank
from wardflow.operators import drift
from wardflow.plans.monitoring import (CATEGORICAL, MONITORED, SCENARIOS, WINDOW_COLUMNS, MonitoringRun, perturb,
                                       review_decisions)

# The section that each drifted copy is meant to trip.
INTENDED = {"age_shift": "numeric", "score_shift": "prediction", "null_age": "missingness",
            "force_region": "categorical", "flip_labels": "performance", "drop_column": "schema"}
SECTIONS = ("schema", "missingness", "numeric", "categorical", "prediction", "performance", "calibration")
LEVEL_MISSING = "__null__"


def monitoring_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the baseline and each drifted copy of it against the baseline.

    All copies are graded side by side as windows of one run.  A copy that lacks a
    column has no numeric, categorical or prediction section.
    """
    live = MonitoringRun(spark, data_dir)
    baseline = live.baseline_rows
    copies = {name: perturb(baseline, None if name == "none" else name).withColumn("window_id", F.lit(name))
              for name in ("none", *SCENARIOS)}
    schemas = {name: live.schema(copy.select(*[c for c in WINDOW_COLUMNS if c in copy.columns]))
               for name, copy in copies.items()}
    broken = {name for name, rows in schemas.items() if not rows.where("status = 'critical'").isEmpty()}
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), copies.values())
    run = MonitoringRun(spark, data_dir, windows=together, baseline=baseline)
    performance, calibration = run.performance_and_calibration
    whole = ~F.col("window_id").isin(*broken)
    graded = {"missingness": run.missingness().where(whole), "numeric": run.numeric().where(whole),
              "categorical": run.categorical().where(whole), "prediction": run.prediction().where(whole),
              "performance": performance, "calibration": calibration}
    parts = [rows.select("window_id", F.lit(section).alias("section"), "status") for section, rows in graded.items()]
    parts += [rows.select(F.lit(name).alias("window_id"), F.lit("schema").alias("section"), "status")
              for name, rows in schemas.items()]
    parts += [run.missingness([f for f in MONITORED if f in copies[name].columns]).where(F.col("window_id") == name)
              .select("window_id", F.lit("missingness").alias("section"), "status") for name in sorted(broken)]
    return drill_report(reduce(DataFrame.unionByName, parts))


def drill_report(grades: DataFrame) -> DataFrame:
    """One row per scenario from the grades (window_id, section, status) of its copy."""
    names = ("critical", "warning")
    worst = grades.groupBy("window_id", "section").agg(F.max_by("status", severity_rank("status")).alias("status"))
    lists = worst.groupBy("window_id").agg(*[
        F.collect_set(F.when(F.col("status") == status, F.col("section"))).alias(status) for status in names])
    order = F.array(*[F.lit(s) for s in SECTIONS])
    listed = lists.join(review_decisions(worst).select("window_id", "decision"), "window_id").select(
        F.col("window_id").alias("scenario"), "decision",
        *[F.array_intersect(order, status).alias(f"{status}_sections") for status in names])
    tripped = F.concat("critical_sections", "warning_sections")
    intended = F.create_map(*[F.lit(x) for pair in INTENDED.items() for x in pair])[F.col("scenario")]
    return listed.withColumn("caught", F.when(F.col("scenario") == "none", F.size(tripped) == 0)
                             .otherwise(F.array_contains(tripped, intended)))


def score_shift_by_level(windows: DataFrame, baseline: DataFrame) -> DataFrame:
    """Split the shift of each window's mean score into what each group's share and each group's scores moved.

    Both inputs are first reduced to one row per window, dimension and level.
    """
    def levels(rows: DataFrame, *keys: str) -> DataFrame:
        long = drift.unpivot(rows, [*keys, "probability"], CATEGORICAL, "string").withColumnRenamed("feature", "dimension")
        return long.groupBy(*keys, "dimension", F.coalesce("value", F.lit(LEVEL_MISSING)).alias("level")).agg(
            F.count("*").alias("n"), F.sum("probability").alias("total"))

    found, known = levels(windows, "window_id"), levels(baseline)
    sizes = found.groupBy("window_id", "dimension").agg(F.sum("n").alias("rows"))
    overall = known.groupBy("dimension").agg(F.sum("n").alias("known_rows"),
                                             (F.sum("total") / F.sum("n")).alias("overall_mean"))
    # Every window also gets the levels that only the baseline has.
    expected = sizes.join(known.select("dimension", "level", F.col("n").alias("known_n"),
                                       F.col("total").alias("known_total")), "dimension")
    both = expected.drop("rows").join(found, ["window_id", "dimension", "level"], "full").join(
        sizes, ["window_id", "dimension"]).join(overall, "dimension")
    rows = both.select(
        "window_id", "dimension", "level", "overall_mean", F.coalesce(F.col("n") / F.col("rows"), F.lit(0.0)).alias("window_share"),
        F.coalesce(F.col("known_n") / F.col("known_rows"), F.lit(0.0)).alias("baseline_share"),
        (F.col("total") / F.col("n")).alias("window_mean"), (F.col("known_total") / F.col("known_n")).alias("baseline_mean"))
    usual = F.coalesce("baseline_mean", "window_mean")
    return rows.select(
        "window_id", "dimension", "level", "window_share", "baseline_share", "window_mean", "baseline_mean",
        ((F.col("window_share") - F.col("baseline_share")) * (usual - F.col("overall_mean"))).alias("mix_effect"),
        F.coalesce(F.col("window_share") * (F.col("window_mean") - F.col("baseline_mean")), F.lit(0.0)).alias("score_effect"))


def explain_score_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups that moved each window's mean score against the baseline, by a changed mix or by changed scores."""
    run = MonitoringRun(spark, data_dir)
    return score_shift_by_level(run.windows, run.baseline_rows)
