"""Feature and training jobs: train-only preprocessing, the model matrix,
MLlib training, calibration, threshold choice and model selection.

``ModellingRun`` builds the feature source (model source rows with calendar
features and their split) once, fits preprocessing state on train rows only
and stores the matrix, so several models reuse one matrix.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, lru_cache

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.columns import temporal_columns
from wardflow.operators import features as feat
from wardflow.operators import metrics, models
from wardflow.operators.features import FeatureState
from wardflow.operators.quality import table_fingerprint
from wardflow.operators.scoring import Bundle, state_fingerprint
from wardflow.plans.curated import CuratedBuild
from wardflow.sources.sinks import (current_version, new_run_dir, path_exists, publish_version, shared_root, stored,
                                    write_dataset, write_evidence)

ID_COLUMNS = ("admission_id", "patient_id", "admission_datetime")
KEPT_COLUMNS = (*ID_COLUMNS, "split", "target")
FAMILY_ORDER = {"logistic": 0, "random_forest": 1, "boosted_trees": 2}


class ModellingRun:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.build = CuratedBuild(spark, data_dir)

    @cached_property
    def source(self) -> DataFrame:
        """Eligible model-source rows with calendar features and their split."""
        split = self.build.grouped_split
        cal = temporal_columns("admission_datetime")
        return stored(split.withColumns({k: v for k, v in cal.items() if k != "admission_hour"}), "model-rows")

    @cached_property
    def train_rows(self) -> DataFrame:
        return self.source.where(F.col("split") == "train")

    @cached_property
    def state(self) -> feat.FeatureState:
        return feat.FeatureState.fit(self.train_rows)

    @cached_property
    def matrix(self) -> DataFrame:
        return stored(self.state.encode(self.source, keep=KEPT_COLUMNS), "model-matrix")

    @property
    def matrix_columns(self) -> list[str]:
        return [*self.state.encoded_columns(), "features"]

    @cached_property
    def feature_names(self) -> list[str]:
        return self.state.output_columns()

    def split(self, name: str) -> DataFrame:
        return self.matrix.where(F.col("split") == name)

    def fit(self, family: str, params: dict | None = None):
        return models.fit_family(family, self.split("train"), self.feature_names, params=params)

    def scores(self, model, split: str) -> DataFrame:
        s = models.predict(model, self.split(split)).select("admission_id", "target", "probability_raw")
        return s.withColumn("p", metrics.clipped("probability_raw")).withColumn("label", F.col("target"))


def fit_numeric_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.fit_numeric(ModellingRun(spark, data_dir).train_rows).drop("_order")


def fit_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.fit_levels(ModellingRun(spark, data_dir).train_rows)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_catalog(spark, ModellingRun(spark, data_dir).state)


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model matrix of every split: identifiers, split, target and features.

    ``features`` holds a whole matrix row, one entry per output column of the feature catalog.
    Also writes features, targets and identifiers as tables of their own, each in a folder per split.
    """
    run = ModellingRun(spark, data_dir)
    write_split_tables(run.matrix, run.matrix_columns, new_run_dir(spark, "split-tables"))
    return run.matrix


def write_split_tables(matrix: DataFrame, features: list[str], path: str) -> None:
    """Write ``features``, ``targets`` and ``identifiers`` below ``path``; admission_id joins them."""
    for name, columns in {"features": ["admission_id", *features], "targets": ["admission_id", "target"],
                          "identifiers": ID_COLUMNS}.items():
        write_dataset(matrix.select(*columns, "split"), f"{path}/{name}", partition_by="split")


def split_fingerprints(matrix: DataFrame) -> dict[str, str]:
    return {r["split"]: r["fingerprint"] for r in table_fingerprint(matrix, "split").collect()}


def check_splits(matrix: DataFrame, expected: dict[str, str]) -> None:
    """Refuse a matrix whose splits are not those that were fingerprinted."""
    found = split_fingerprints(matrix)
    changed = sorted(s for s in {*found, *expected} if found.get(s) != expected.get(s))
    if changed:
        raise ValueError(f"splits differ from their fingerprints: {', '.join(changed)}")


def write_feature_dataset(run: ModellingRun, path: str | None = None, replace: bool = False) -> str:
    path = path or new_run_dir(run.spark, "features")
    write_dataset(run.matrix, path, partition_by="split", replace=replace)
    state_df = run.spark.createDataFrame([(json.dumps(run.state.to_json()),)], "state string")
    state_df.coalesce(1).write.mode("errorifexists").text(path + "_state")
    return path


def write_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matrix as Parquet partitioned by split into a fresh folder and
    report the rows found per split when read back."""
    run = ModellingRun(spark, data_dir)
    path = write_feature_dataset(run)
    back = spark.read.parquet(path)
    return back.groupBy("split").agg(F.count(F.lit(1)).alias("rows")).withColumn("path", F.lit(path))


def feature_matrix_check(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ModellingRun(spark, data_dir)
    path = write_feature_dataset(run)
    return feat.matrix_checks(spark.read.parquet(path), run.state.encoded_columns()).unionByName(same_columns_check(spark, path))


def same_columns_check(spark: SparkSession, path: str) -> DataFrame:
    """Whether all splits of a written matrix have the same columns, in the same order and types."""
    folders = [f"{path}/split={s}" for s in ("train", "validation", "test")]
    kinds = {tuple(spark.read.parquet(folder).dtypes) for folder in folders if path_exists(spark, folder)}
    other = max(len(kinds) - 1, 0)
    return spark.createDataFrame([("splits_with_other_columns", other, other == 0)],
                                 "check_name string, observed long, passed boolean")


def leakage_guard(spark: SparkSession, data_dir: str, predictors: tuple[str, ...] = feat.PREDICTORS) -> DataFrame:
    """Verdict per predictor against the feature source schema (model source
    plus calendar features); reads no data rows and fails on any rejection."""
    cols = list(CuratedBuild(spark, data_dir).model_source.columns) + list(temporal_columns("x"))
    verdicts = feat.leakage_guard(cols, predictors)
    out = spark.createDataFrame(verdicts, "feature string, verdict string")
    feat.assert_no_leakage(verdicts)
    return out


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ModellingRun(spark, data_dir)
    model = run.fit("logistic")
    model.write().overwrite().save(new_run_dir(spark, "models") + "/logistic")
    return spark.createDataFrame(models.coefficient_rows(model, run.feature_names),
                                 "term string, coefficient double, direction string, odds_ratio double")


def _importances(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    run = ModellingRun(spark, data_dir)
    model = run.fit(family)
    model.write().overwrite().save(new_run_dir(spark, "models") + f"/{family}")
    return spark.createDataFrame(models.importance_rows(model, run.feature_names), "feature string, importance double")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _importances(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _importances(spark, data_dir, "boosted_trees")


def calibrate_scores(spark: SparkSession, data_dir: str, family: str = "logistic") -> DataFrame:
    """Calibration choice for one family's validation scores."""
    run = ModellingRun(spark, data_dir)
    table, _, _ = models.fit_calibrators(run.scores(run.fit(family), "validation"))
    return table


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 20) -> DataFrame:
    """Importance of each feature to the selected model, on the validation rows it was selected on.

    The rows are prepared as for scoring, with the preprocessing saved in the bundle.
    """
    bundle, run = current_bundle(spark, data_dir), ModellingRun(spark, data_dir)
    run.state = bundle.state
    check_splits(run.matrix, bundle.split_fingerprints)
    _, read = models.columns_read(bundle.model, bundle.features)
    validation = run.source.where(F.col("split") == "validation")
    return models.permutation_importance(bundle.model, bundle.state.transform(validation, ["admission_id", "target"], set(read)),
                                         bundle.features, "admission_id", repeats=repeats)


def top_features(spark: SparkSession, data_dir: str, k: int = 20, family: str = "random_forest") -> DataFrame:
    """Top k features by importance, the first three flagged as explanation labels."""
    imp = _importances(spark, data_dir, family)
    ranked = imp.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")))
    return ranked.where(F.col("rank") <= k).withColumn("explanation_label", F.col("rank") <= 3)


def evaluate_family(run: ModellingRun, family: str, model, min_recall: float = 0.8) -> dict:
    """Calibrate on validation, pick the threshold there, and return the pieces."""
    val = run.scores(model, "validation")
    table, cals, chosen = models.fit_calibrators(val)
    cal = cals[chosen]
    v = cal.apply(val, "p", "_c").withColumn("p", metrics.clipped("_c")).withColumn("family", F.lit(family))
    v = stored(v, "validation-scores")
    sweep = metrics.threshold_sweep(v, ["family"])
    thr = metrics.select_threshold(sweep, ["family"], min_recall).first()["threshold"]
    return {"model": model, "calibrator": cal, "calibration": chosen, "threshold": float(thr), "validation": v}


def split_metrics(scored: DataFrame, keys: list[str], threshold_col: str) -> DataFrame:
    rank = metrics.ranking_metrics(scored, keys).select(*keys, "roc_auc", "average_precision")
    loss = metrics.probability_losses(scored, keys).select(*keys, "brier")
    conf = metrics.confusion_counts(scored, keys, threshold=F.col(threshold_col))
    r = metrics.rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    conf = conf.select(*keys, r["recall"].alias("recall"))
    return rank.join(loss, keys).join(conf, keys)


def train_and_select(spark: SparkSession, data_dir: str, families: tuple[str, ...] = models.FAMILIES,
                     min_recall: float = 0.8, ap_margin: float = 0.02) -> DataFrame:
    """Fit, calibrate and threshold each family on validation, select one by
    the recommendation rule, evaluate only the selected one on test and publish
    the bundle (model, calibrator, threshold, feature list, fingerprints), which
    all scoring of this data folder then uses.

    The model matrix is written first, and training starts only if the written
    splits have the fingerprints of the computed ones.  The metrics of each split are
    written as evidence."""
    run = ModellingRun(spark, data_dir)
    fingerprints = split_fingerprints(run.matrix)
    check_splits(spark.read.parquet(write_feature_dataset(run)).select(*run.matrix.columns), fingerprints)
    # Families are independent, and each trains in many short jobs that leave the cluster idle.
    with ThreadPoolExecutor(len(families)) as pool:
        fitted = dict(zip(families, pool.map(inheritable_thread_target(spark)(
            lambda f: evaluate_family(run, f, run.fit(f), min_recall)), families)))
    val = None
    for f, r in fitted.items():
        part = r["validation"].select("family", "admission_id", "p", "label", F.lit(r["threshold"]).alias("threshold"))
        val = part if val is None else val.unionByName(part)
    val_m = split_metrics(val, ["family"], "threshold").collect()
    prev = run.matrix.where(F.col("split") == "train").agg(F.avg(F.col("target").cast("double"))).first()[0] or 0.0
    vrows = run.matrix.where(F.col("split") == "validation").agg(
        F.avg(F.pow(F.lit(prev) - F.col("target").cast("double"), 2))).first()[0]
    by = {r["family"]: r for r in val_m}
    ok = [f for f in families if by[f]["recall"] >= min_recall and by[f]["brier"] <= vrows]
    selected = None
    if ok:
        best = max(by[f]["average_precision"] for f in ok)
        near = [f for f in ok if by[f]["average_precision"] >= best - ap_margin]
        selected = min(near, key=lambda f: (by[f]["brier"], FAMILY_ORDER[f], -by[f]["average_precision"]))
    rows = [(f, "validation", by[f]["roc_auc"], by[f]["average_precision"], by[f]["brier"], by[f]["recall"],
             fitted[f]["threshold"], f == selected) for f in families]
    if selected is not None:
        r = fitted[selected]
        test = r["calibrator"].apply(run.scores(r["model"], "test"), "p", "_c").withColumn(
            "p", metrics.clipped("_c")).withColumn("family", F.lit(selected)).withColumn(
            "threshold", F.lit(r["threshold"]))
        t = split_metrics(test, ["family"], "threshold").first()
        rows.append((selected, "test", t["roc_auc"], t["average_precision"], t["brier"], t["recall"],
                     r["threshold"], True))
        publish_version(spark, bundle_root(spark, data_dir), {
            "bundle": save_bundle(spark, run, selected, r, fingerprints)})
    report = spark.createDataFrame(rows, "family string, split string, roc_auc double, average_precision double, "
                                         "brier double, recall double, threshold double, selected boolean")
    write_evidence({s: report.where(F.col("split") == s) for s in ("validation", "test")}, new_run_dir(spark, "training"))
    return report


MODEL_CLASSES = {"logistic": LogisticRegressionModel, "random_forest": PipelineModel, "boosted_trees": PipelineModel}
CALIBRATOR_CLASSES = {"sigmoid": LogisticRegressionModel, "isotonic": IsotonicRegressionModel}


def bundle_root(spark: SparkSession, data_dir: str) -> str:
    """Where the bundles trained on a data folder are published."""
    return f"{shared_root(spark)}/bundles/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def current_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    """The bundle that training last published for a data folder.

    Training runs only where none was ever published; if it selects no model, this fails.
    """
    root = bundle_root(spark, data_dir)
    if current_version(spark, root) is None:
        train_and_select(spark, data_dir)
    version = current_version(spark, root)
    if version is None:
        raise RuntimeError(f"training on {data_dir} selected no model")
    return load_bundle(spark, version["bundle"])


@lru_cache(maxsize=8)
def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read a saved bundle; one whose features or preprocessing differ from what was saved is refused."""
    meta = json.loads(spark.read.text(path + "/meta").first()[0])
    method = meta["calibration"]
    calibrator = models.Calibrator(method, CALIBRATOR_CLASSES[method].load(path + "/calibrator")
                                   if method != "none" else None)
    bundle = Bundle(FeatureState.from_json(meta["state"]), MODEL_CLASSES[meta["family"]].load(path + "/model"),
                    calibrator, meta["threshold"], meta["features"], meta["family"], meta["split_fingerprints"])
    bundle.check(meta["features"], meta["fingerprint"])
    return bundle


def save_bundle(spark: SparkSession, run: ModellingRun, family: str, fitted: dict, fingerprints: dict,
                path: str | None = None) -> str:
    """Write model, calibrator and, last, the description that marks the bundle as complete."""
    path = path or new_run_dir(spark, "bundles")
    fitted["model"].write().overwrite().save(path + "/model")
    if fitted["calibrator"].model is not None:
        fitted["calibrator"].model.write().overwrite().save(path + "/calibrator")
    meta = {"family": family, "calibration": fitted["calibration"], "threshold": fitted["threshold"],
            "features": run.feature_names, "state": run.state.to_json(),
            "fingerprint": state_fingerprint(run.state), "split_fingerprints": fingerprints}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(path + "/meta")
    return path
