"""Evaluation jobs over the scores the deployed model logged.

The scored set pairs each admission's first valid logged score with the
first outcome that has a stay length, labelled long stay at seven days or
more.  All jobs evaluate every model version in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.columns import nan_to_null, utc_wall_clock
from wardflow.operators import metrics
from wardflow.operators.ordering import global_position
from wardflow.plans.curated import CuratedBuild
from wardflow.sources.tables import first_per_key, read_source

MODEL = ["model_version"]


def first_scores(window_scores: DataFrame) -> DataFrame:
    """Per admission, the valid score with the earliest time, then the smaller version."""
    valid = window_scores.where(F.col("admission_id").isNotNull() & nan_to_null("probability").isNotNull())
    order = F.struct("scored_at", "model_version", "probability")
    first = valid.groupBy("admission_id").agg(F.min_by(order, order).alias("_s"))
    return first.select("admission_id", "_s.scored_at", "_s.model_version", "_s.probability")


def scored_set_from(window_scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(admission_id, model_version, scored_at, probability, p, label); outcomes need source positions."""
    oc = first_per_key(outcomes.where(F.col("length_of_stay_days").isNotNull()), ["admission_id"])
    oc = oc.select("admission_id", (F.col("length_of_stay_days") >= 7).alias("label"))
    s = first_scores(window_scores).join(oc, "admission_id", "inner")
    return s.withColumn("p", metrics.clipped("probability"))


def scored_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_set_from(read_source(spark, data_dir, "window_scores"),
                           read_source(spark, data_dir, "outcomes", True))


def confusion_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return metrics.confusion_metrics(scored_set(spark, data_dir), MODEL, threshold=threshold)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    r = metrics.ranking_metrics(scored_set(spark, data_dir), MODEL)
    return r.select("model_version", F.col("positives").cast("long"), F.col("negatives").cast("long"), "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    r = metrics.ranking_metrics(scored_set(spark, data_dir), MODEL)
    prevalence = F.col("positives") / (F.col("positives") + F.col("negatives"))
    return r.select("model_version", "average_precision", prevalence.alias("prevalence"),
                    (F.col("average_precision") - prevalence).alias("lift"))


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.probability_losses(scored_set(spark, data_dir), MODEL)


def reliability_bins(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    return metrics.reliability_bins(scored_set(spark, data_dir), MODEL, bins=bins)


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.calibration_error(reliability_bins(spark, data_dir), MODEL)


def calibration_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.calibration_line(scored_set(spark, data_dir), MODEL)


def bootstrap_intervals(spark: SparkSession, data_dir: str, seed: int = 42, resamples: int = 50) -> DataFrame:
    return metrics.bootstrap_intervals(scored_set(spark, data_dir), MODEL, seed=seed, resamples=resamples)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_sweep(scored_set(spark, data_dir), MODEL)


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.select_threshold(threshold_sweep(spark, data_dir), MODEL)


def select_threshold_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.select_threshold_by_cost(threshold_sweep(spark, data_dir), MODEL)


def scored_with_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored set joined to the first admissions row and that patient's first row."""
    adm = first_per_key(read_source(spark, data_dir, "admissions", True), ["admission_id"]).select(
        "admission_id", F.col("patient_id").alias("_pid"))
    pat = first_per_key(read_source(spark, data_dir, "patients", True), ["patient_id"]).select(
        F.col("patient_id").alias("_pid"), "age", "sex", "deprivation_decile")
    return scored_set(spark, data_dir).join(adm, "admission_id", "left").join(pat, "_pid", "left")


def subgroup_metrics(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    s = scored_with_patients(spark, data_dir)
    return metrics.subgroup_metrics(s, MODEL, metrics.subgroup_columns(), min_rows=min_rows)


def subgroup_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.subgroup_disparity(subgroup_metrics(spark, data_dir), MODEL)


def exemplar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.exemplar_rows(scored_set(spark, data_dir), MODEL, "admission_id")


def recommend_model(spark: SparkSession, data_dir: str, min_recall: float = 0.8, ap_margin: float = 0.02) -> DataFrame:
    """Acceptable versions meet recall at 0.5 and beat the prevalence Brier;
    among those within ``ap_margin`` of the best AP pick the lowest Brier,
    then the highest AP, then the smallest version."""
    s = scored_set(spark, data_dir)
    conf = metrics.confusion_metrics(s, MODEL).select("model_version", "recall")
    rank = metrics.ranking_metrics(s, MODEL).select("model_version", "average_precision")
    prev = s.groupBy("model_version").agg(F.avg(F.col("label").cast("double")).alias("_prev"))
    loss = (s.join(prev, "model_version")
            .groupBy("model_version").agg(
                F.avg(F.pow(F.col("p") - F.col("label").cast("double"), 2)).alias("brier"),
                F.avg(F.pow(F.col("_prev") - F.col("label").cast("double"), 2)).alias("prevalence_brier")))
    m = conf.join(rank, MODEL).join(loss, MODEL)
    m = m.withColumn("acceptable", (F.col("recall") >= min_recall) & (F.col("brier") <= F.col("prevalence_brier")))
    # One row per model version: the ranking below runs over that small table.
    every = Window.partitionBy()
    m = m.withColumn("_best", F.max(F.when(F.col("acceptable"), F.col("average_precision"))).over(every))
    near = F.col("acceptable") & (F.col("average_precision") >= F.col("_best") - ap_margin)
    order = Window.partitionBy().orderBy(F.col("brier"), F.col("average_precision").desc(), F.col("model_version"))
    m = m.withColumn("_rank", F.when(near, F.row_number().over(order)))
    m = m.withColumn("_first", F.min("_rank").over(every))
    return m.select("model_version", "acceptable",
                    F.coalesce(near & (F.col("_rank") == F.col("_first")), F.lit(False)).alias("recommended"))


def holdout_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation (scored in 2024) against holdout (2025) per model version, with flags and a verdict."""
    s = scored_set(spark, data_dir).withColumn(
        "split", F.when(F.year(utc_wall_clock("scored_at")) == 2024, "validation")
        .when(F.year(utc_wall_clock("scored_at")) == 2025, "holdout"))
    s = s.where(F.col("split").isNotNull())
    keys = ["model_version", "split"]
    conf = metrics.confusion_metrics(s, keys).select(*keys, "recall", "specificity", "balanced_accuracy")
    rank = metrics.ranking_metrics(s, keys).select(*keys, "roc_auc", "average_precision")
    loss = metrics.probability_losses(s, keys).select(*keys, "brier")
    m = conf.join(rank, keys).join(loss, keys)
    names = ["roc_auc", "average_precision", "brier", "recall", "specificity", "balanced_accuracy"]
    v = m.where(F.col("split") == "validation").select("model_version", *[F.col(c).alias(f"v_{c}") for c in names])
    h = m.where(F.col("split") == "holdout").select("model_version", *[F.col(c).alias(f"h_{c}") for c in names])
    j = v.join(h, "model_version", "inner")
    flags = F.array_compact(F.array(
        F.when(F.col("h_specificity") < 0.5, F.lit("low_specificity")),
        F.when(F.col("v_average_precision") - F.col("h_average_precision") > 0.15, F.lit("ap_drop")),
        F.when(F.col("h_balanced_accuracy") < 0.55, F.lit("low_balanced_accuracy")),
        F.when(F.col("h_recall") < 0.7, F.lit("low_recall"))))
    verdict = (F.when((F.col("h_recall") < 0.7) & (F.col("h_balanced_accuracy") < 0.55), "reject")
               .when(F.size(flags) > 0, "defer").otherwise("approve_with_conditions"))
    return j.select("model_version",
                    *[(F.col(f"v_{c}") - F.col(f"h_{c}")).alias(f"d_{c}")
                      for c in ("roc_auc", "average_precision", "brier", "recall")],
                    flags.alias("flags"), verdict.alias("verdict"))


def rank_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixture score 0.15 + 0.75 r, clipped to [0.01, 0.99], from the rank r of
    age + 2 * NEWS2 + comorbidities among trusted admissions."""
    t = CuratedBuild(spark, data_dir).trusted
    s = (F.coalesce(F.col("age"), F.lit(0)).cast("long") + 2 * F.coalesce(F.col("initial_news2_score"), F.lit(0))
         + F.coalesce(F.col("comorbidity_count"), F.lit(0)))
    rows = t.select("admission_id", s.alias("s"))
    n = rows.count()
    ranked = global_position(rows, ["s", "admission_id"])
    r = (F.col("position") + 1) / F.lit(float(max(n, 1)))
    return ranked.select("admission_id", "s", F.least(F.greatest(0.15 + 0.75 * r, F.lit(0.01)), F.lit(0.99)).alias("score"))


def baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant scores from train prevalence (and its majority class), scored on every split."""
    split = CuratedBuild(spark, data_dir).grouped_split
    y = F.col("target").cast("double")
    prevalence = split.where(F.col("split") == "train").agg(F.avg(y)).first()[0] or 0.0
    scores = {"prevalence": float(prevalence), "majority": 1.0 if prevalence >= 0.5 else 0.0}
    models = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(v).alias("score")) for m, v in scores.items()])
    long = split.select("split", y.alias("_y"), F.explode(models).alias("_m")).select("split", "_y", "_m.*")
    return long.groupBy("model", "split").agg(
        F.first("score").alias("score"), F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col("score") - F.col("_y"), 2)).alias("brier"))
