"""All scoring uses the bundle that model selection published, and never refits it."""

import pytest
from pyspark.sql import functions as F

from wardflow.plans import modelling


@pytest.fixture(scope="module")
def selection(spark, sf001):
    return modelling.train_and_select(spark, sf001, families=("logistic",)).collect()


@pytest.fixture
def no_training(selection, monkeypatch):
    def refuse(*_):
        raise AssertionError("a published bundle was trained again")
    monkeypatch.setattr(modelling, "train_and_select", refuse)


def test_changed_splits_are_refused(spark):
    rows = spark.createDataFrame([("a", "train", 1), ("b", "validation", 2), ("c", "test", 3)], "id string, split string, x int")
    marks = modelling.split_fingerprints(rows)
    modelling.check_splits(rows.orderBy(F.desc("id")), marks)
    with pytest.raises(ValueError, match="fingerprints: test, train"):
        modelling.check_splits(rows.withColumn("x", F.when(F.col("x") != 2, 9).otherwise(2)), marks)


def test_importance_uses_the_preprocessing_of_the_bundle(spark, sf001, no_training, monkeypatch):
    def refuse(*_):
        raise AssertionError("preprocessing was fitted again")
    monkeypatch.setattr(modelling.FeatureState, "fit", refuse)
    rows = modelling.permutation_importance(spark, sf001, repeats=1).collect()
    assert sorted(r.feature for r in rows) == sorted(modelling.current_bundle(spark, sf001).features)
