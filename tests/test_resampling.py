"""Bootstrap intervals and permutation importance against plain versions that copy rows."""

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier

from wardflow.operators import metrics, models


def average_precision(y, p):
    values = np.unique(p)[::-1]
    hits = np.array([[(y & (p == v)).sum(), (y & (p >= v)).sum() / (p >= v).sum()] for v in values])
    return (hits[:, 0] * hits[:, 1]).sum() / y.sum()


def roc_auc(y, p):
    above = p[y][:, None] - p[~y][None, :]
    return ((above > 0) + (above == 0) / 2).mean()


def test_bootstrap_intervals_equal_those_of_resampled_rows(spark):
    rng = np.random.default_rng(1)
    y = rng.random(400) < 0.3
    p = np.round(np.clip(0.35 + 0.25 * y + rng.normal(0, 0.2, 400), 0, 1), 3)
    rows = [("m", bool(a), float(b)) for a, b in zip(y, p)] + [("one_class", True, 0.7)] * 5
    got = metrics.bootstrap_intervals(spark.createDataFrame(rows, "model string, label boolean, p double"), ["model"])
    got = {r.metric: r for r in got.collect() if r.model == "m" or r.used}
    assert set(got) == set(metrics.BOOTSTRAP_METRICS) and {r.used for r in got.values()} == {50}
    samples = []
    for _ in range(400):
        i = rng.integers(0, 400, 400)
        a, b = y[i], p[i]
        flagged = b >= 0.5
        samples.append([roc_auc(a, b), average_precision(a, b), (a & flagged).sum() / a.sum(),
                        (a & flagged).sum() / flagged.sum(), ((b - a) ** 2).mean()])
    for name, (low, high) in zip(metrics.BOOTSTRAP_METRICS, np.percentile(samples, [2.5, 97.5], axis=0).T):
        assert abs(got[name].lower - low) < 0.05 and abs(got[name].upper - high) < 0.05
        assert got[name].lower < got[name].upper


def test_permutation_importance_equals_rescoring_of_permuted_rows(spark):
    rng = np.random.default_rng(2)
    x, z = rng.integers(0, 4, 90), rng.integers(0, 3, 90)
    y = x + rng.normal(0, 1, 90) > 2
    rows = spark.createDataFrame([(f"A{i:03d}", bool(y[i]), int(x[i]), float(z[i])) for i in range(90)],
                                 "admission_id string, target boolean, x int, z double")
    train = models.assemble(rows.selectExpr("*", "double(target) AS y"), ["x", "z"])
    model = DecisionTreeClassifier(labelCol="y", maxDepth=1).fit(train)  # splits on x alone
    score = {r.x: r.probability_raw for r in models.predict(model, train).select("x", "probability_raw").collect()}
    got = {r.feature: r for r in models.permutation_importance(model, rows, ["x", "z"], "admission_id", repeats=4).collect()}

    def ap(values):
        return average_precision(y, np.array([score[v] for v in values]))

    drops = []
    for step, start in models.position_bijections(90, 4, models.SEED):
        to = (step * np.arange(90) + start) % 90
        assert sorted(to) == list(range(90))
        permuted = np.empty_like(x)
        permuted[to] = x
        drops.append(ap(x) - ap(permuted))
    assert np.isclose(got["x"].mean_drop, np.mean(drops)) and np.isclose(got["x"].std_drop, np.std(drops))
    assert got["x"]["rank"] == 1 and got["x"].mean_drop > 0.05
    assert (got["z"].mean_drop, got["z"].std_drop, got["z"]["rank"]) == (0, 0, 2)


def test_permuted_rows_are_dealt_out_by_their_number(spark, monkeypatch):
    train = spark.range(60).selectExpr("id AS admission_id", "id % 3 = 0 AS target", "double(id % 3 = 0) AS y", "id % 5 AS x", "id % 7 AS z")
    model = DecisionTreeClassifier(labelCol="y", maxDepth=2).fit(models.assemble(train, ["x", "z"]))
    ranked, parts = metrics.ranking_metrics, []

    def watched(scores, *args, **kw):
        parts.append(scores.rdd.getNumPartitions())
        return ranked(scores, *args, **kw)

    monkeypatch.setattr(metrics, "ranking_metrics", watched)
    monkeypatch.setattr(models, "TRIES_PER_TASK", 40)
    models.permutation_importance(model, train, ["x", "z"], "admission_id", repeats=4)
    assert parts[-1] >= 60 * 4 * 2 / 40
