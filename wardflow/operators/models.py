"""Model fitting, calibration and importance with Spark MLlib.

Models train on feature matrix rows held in one vector column.  Scores are the positive-class probability taken from
MLlib's probability vector with ``vector_to_array``; evaluation reuses
:mod:`wardflow.operators.metrics`, so every figure is computed the same way
for logged scores and for freshly trained models.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.columns import logit
from wardflow.operators import metrics
from wardflow.operators.ordering import global_position
from wardflow.sources.sinks import stored

FAMILIES = ("logistic", "random_forest", "boosted_trees")

# Hyper-parameters of the three model families.
LOGISTIC = {"C": 1.0, "max_iter": 2000}
FOREST = {"trees": 300, "depth": 6, "min_leaf": 3}
BOOSTED = {"rounds": 200, "depth": 3, "rate": 0.03, "subsample": 0.9}
SEED = 42

TRIES_PER_TASK = 500_000  # permuted rows that one task scores
TRAINING_ROWS_PER_TASK = (20_000, 250_000)  # least and most training rows of one task


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def dealt_out(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` training rows in even parts, one for each core unless those would be very small or large.

    Training passes over its rows hundreds of times, and each pass takes as long as its longest
    task.  Many small parts cost more than their rows, and forests keep a kilobyte beside every row.
    Large tables get the same number of parts for every core, or a few parts would run while most cores wait.
    """
    least, most = TRAINING_ROWS_PER_TASK
    cores = rows.sparkSession.sparkContext.defaultParallelism
    per_core = math.ceil(n / (cores * most))
    return rows.repartition(max(1, min(math.ceil(n / least), cores * per_core)))


def fit_family(family: str, train: DataFrame, features: Sequence[str], label: str = "target",
               params: dict | None = None) -> Model:
    """Fit one family on an assembled train frame (vector column ``features``)."""
    data = train.select("features", F.col(label).cast("double").alias("_label"))
    if family == "logistic":
        p = {**LOGISTIC, **(params or {})}
        n = data.count()
        est = LogisticRegression(featuresCol="features", labelCol="_label", maxIter=p["max_iter"],
                                 regParam=1.0 / (p["C"] * max(n, 1)), elasticNetParam=0.0,
                                 standardization=False, tol=1e-8)
        model = est.fit(dealt_out(data, n))
        if model.summary.totalIterations >= p["max_iter"]:
            raise RuntimeError("logistic regression did not converge")
        return model
    if family == "random_forest":
        p = {**FOREST, **(params or {})}
        return fit_trees(RandomForestClassifier(labelCol="_label", numTrees=p["trees"], maxDepth=p["depth"],
                                                minInstancesPerNode=p["min_leaf"], featureSubsetStrategy="sqrt",
                                                seed=SEED), data)
    if family == "boosted_trees":
        p = {**BOOSTED, **(params or {})}
        return fit_trees(GBTClassifier(labelCol="_label", maxIter=p["rounds"], maxDepth=p["depth"],
                                       stepSize=p["rate"], subsamplingRate=p["subsample"],
                                       featureSubsetStrategy=str(p["subsample"]), seed=SEED), data)
    raise ValueError(f"unknown model family {family}")


def fit_trees(trees: Estimator, data: DataFrame) -> PipelineModel:
    """Fit trees behind a stage that picks the columns they work on.

    Trees visit every column of every row, also the zeros.  A column that differs from
    zero in fewer rows than a forest's leaf needs, such as the level of a free text written
    once, says nothing about other rows.  Where most columns are like that, they are left out.
    """
    filled, n = data.select(Summarizer.numNonZeros(F.col("features")), F.count("*")).first()
    filled = filled.toArray()
    columns = [i for i, n in enumerate(filled) if n >= FOREST["min_leaf"]]
    if not 0 < len(columns) < len(filled) / 2:
        columns = list(range(len(filled)))
    pick = VectorSlicer(inputCol="features", outputCol="split_on", indices=columns)
    rows = dealt_out(pick.transform(data).select("split_on", "_label"), n).persist(StorageLevel.MEMORY_AND_DISK)
    model = trees.setFeaturesCol("split_on").fit(rows)
    rows.unpersist()
    return PipelineModel([pick, model])


def columns_read(model: Model, features: Sequence[str]) -> tuple[Model, list[str]]:
    """The model proper and the features it reads."""
    if not isinstance(model, PipelineModel):
        return model, list(features)
    pick, trees = model.stages
    return trees, [features[i] for i in pick.getIndices()]


def predict(model: Model, assembled: DataFrame, out: str = "probability_raw") -> DataFrame:
    """Positive-class probability as a double column."""
    scored = model.transform(assembled)
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(
        "rawPrediction", "prediction", "probability", "split_on")


def coefficient_rows(model, features: Sequence[str]) -> list[tuple[str, float, str, float]]:
    rows = []
    terms = list(zip(features, model.coefficients.toArray().tolist())) + [("intercept", float(model.intercept))]
    for term, beta in terms:
        direction = "positive" if beta > 0 else "negative" if beta < 0 else "zero"
        rows.append((term, float(beta), direction, math.exp(max(-20.0, min(20.0, beta)))))
    return rows


def importance_rows(model, features: Sequence[str]) -> list[tuple[str, float]]:
    trees, read = columns_read(model, features)
    found = dict(zip(read, trees.featureImportances.toArray().tolist()))
    return [(f, float(found.get(f, 0.0))) for f in features]


class Calibrator:
    """A fitted calibration: none, sigmoid or isotonic."""

    def __init__(self, method: str, model=None):
        self.method, self.model = method, model

    def apply(self, df: DataFrame, p: str, out: str) -> DataFrame:
        if self.method == "none":
            return df.withColumn(out, F.col(p))
        if self.method == "sigmoid":
            a = float(self.model.coefficients[0])
            b = float(self.model.intercept)
            return df.withColumn(out, 1.0 / (1.0 + F.exp(-(F.lit(a) * logit(F.col(p)) + F.lit(b)))))
        iso = self.model
        scored = iso.transform(df.withColumn("_iso_x", F.col(p)))
        return scored.withColumnRenamed("_iso_pred", out).drop("_iso_x")


def fit_calibrators(validation: DataFrame, p: str = "p", label: str = "label",
                    min_isotonic_rows: int = 100) -> tuple[DataFrame, dict[str, Calibrator], str]:
    """Fit sigmoid and isotonic calibrators on validation scores and choose one.

    Returns (one row per method with eligible, brier and chosen; calibrators;
    chosen method).  The choice is the lowest Brier among eligible methods
    within 1e-6 of uncalibrated or better; ties prefer none, then name order.
    """
    v = validation.select(F.col(p).alias("_p"), F.col(label).cast("double").alias("_y")).cache()
    n = v.count()
    sig_data = v.select(array_to_vector(F.array(logit(F.col("_p")))).alias("features"), "_y")
    sig = LogisticRegression(featuresCol="features", labelCol="_y", regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                             standardization=False, maxIter=1000, tol=1e-10).fit(sig_data)
    iso_ok = n >= min_isotonic_rows
    iso = None
    if iso_ok:
        iso = IsotonicRegression(featuresCol="_iso_x", labelCol="_y", predictionCol="_iso_pred", isotonic=True).fit(
            v.withColumn("_iso_x", F.col("_p")))
    cals = {"none": Calibrator("none"), "sigmoid": Calibrator("sigmoid", sig)}
    if iso is not None:
        cals["isotonic"] = Calibrator("isotonic", iso)
    briers = {}
    for name, cal in cals.items():
        out = cal.apply(v, "_p", "_c")
        briers[name] = out.agg(F.avg(F.pow(F.col("_c") - F.col("_y"), 2))).first()[0]
    base = briers["none"]
    eligible = {m: (m != "isotonic" or iso_ok) for m in ("none", "sigmoid", "isotonic")}
    candidates = [m for m in ("none", "isotonic", "sigmoid") if eligible[m] and m in briers
                  and briers[m] <= base + 1e-6]
    chosen = min(candidates, key=lambda m: (briers[m], m != "none", m))
    rows = [(m, eligible[m], briers.get(m), m == chosen) for m in ("none", "sigmoid", "isotonic")]
    v.unpersist()
    table = validation.sparkSession.createDataFrame(rows, "method string, eligible boolean, brier double, chosen boolean")
    return table, cals, chosen


def permutation_importance(model: Model, validation: DataFrame, features: Sequence[str], id_col: str,
                           label: str = "target", repeats: int = 20, seed: int = SEED) -> DataFrame:
    """Drop in validation average precision when one feature's values are
    permuted across rows, per feature over seeded repeats.

    Each repeat pairs every row with another by a seeded bijection on row positions
    and tries the other row's values one feature at a time.  So rows move once a
    repeat and not once a feature, nothing is sorted for a shuffle, and only rows
    whose value really differs are scored again.  Features that the model does not read
    drop by 0 and need no column in ``validation``.
    """
    model, feats = columns_read(model, features)
    rows = validation.select(id_col, F.col(label).cast("boolean").alias("y"),
                             F.array(*[F.col(f).cast("double") for f in feats]).alias("x"))
    rows = global_position(rows, [id_col]).withColumn("features", array_to_vector("x"))
    rows = rows.withColumn("split_on", F.col("features"))
    rows = stored(predict(model, rows).select("position", "y", "x", F.col("probability_raw").alias("p")), "importance")
    n = rows.count()
    if not n:
        raise ValueError("no validation rows to permute")
    pairs = rows.select(F.col("x").alias("other"), F.explode(F.array(*[
        F.struct(F.lit(r).alias("repeat"), ((F.lit(step) * F.col("position") + start) % n).alias("position"))
        for r, (step, start) in enumerate(position_bijections(n, repeats, seed), 1)])).alias("to")).select(
        "to.*", "other").join(rows, "position")
    # Each pair is tried once per feature, so pairs are dealt out by the number of tries and not by their size.
    parts = math.ceil(n * repeats * len(feats) / TRIES_PER_TASK)
    tries = pairs.repartition(parts, "repeat", "position").select("*", F.explode(F.sequence(F.lit(0), F.lit(len(feats) - 1))).alias("k"))
    same = F.col("x")[F.col("k")] == F.col("other")[F.col("k")]
    swapped = F.transform("x", lambda value, i: F.when(i == F.col("k"), F.col("other")[i]).otherwise(value))
    again = predict(model, tries.where(~same).select("k", "repeat", "y", array_to_vector(swapped).alias("features")).withColumn(
        "split_on", F.col("features")))
    scores = tries.where(same).select("k", "repeat", "y", "p").unionByName(
        again.select("k", "repeat", "y", F.col("probability_raw").alias("p")))
    base = metrics.ranking_metrics(rows.withColumn("k", F.lit(-1)), ["k"], "y").first()["average_precision"]
    drop = F.lit(base) - F.col("average_precision")
    out = metrics.ranking_metrics(scores, ["k", "repeat"], "y").groupBy("k").agg(
        F.avg(drop).alias("mean_drop"), F.stddev_pop(drop).alias("std_drop"))
    names = F.array(*[F.lit(f) for f in feats])
    ranked = Window.orderBy(F.col("mean_drop").desc(), "feature")
    out = out.select(names[F.col("k")].alias("feature"), "mean_drop", "std_drop")
    unread = [(f, 0.0, 0.0) for f in features if f not in set(feats)]
    return out.unionByName(validation.sparkSession.createDataFrame(unread, out.schema)).withColumn(
        "rank", F.row_number().over(ranked).cast("int"))


def position_bijections(n: int, count: int, seed: int) -> list[tuple[int, int]]:
    """Seeded (step, start) pairs; ``(step * i + start) % n`` maps the positions 0 to n - 1 onto themselves.

    Steps are small enough for their products to fit a 64-bit number.
    """
    draw, found = random.Random(seed), []
    while len(found) < count:
        step = draw.randrange(1, max(2, min(n, 2 ** 62 // n)))
        if math.gcd(step, n) == 1:
            found.append((step, draw.randrange(n)))
    return found
