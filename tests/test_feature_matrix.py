"""Matrix rows as sparse vectors hold what the wide columns hold, however many levels a free text has."""

import numpy as np
import pytest

from wardflow.operators import models
from wardflow.operators.features import FeatureState
from wardflow.plans.modelling import MODEL_CLASSES

STATE = FeatureState({"age": (50.0, 40.0, 10.0)}, {"weekend": True}, {
    "source": ["Home", "__missing__", "home", "walk-in"], "sex": ["f", "m"]})
ROWS = [(1, 60, None, "home", "f"), (2, None, False, None, "m"), (3, 40, True, "by taxi", None), (4, 51, True, "Home", "x")]


def test_vectors_hold_the_wide_matrix(spark):
    rows = spark.createDataFrame(ROWS, "id int, age int, weekend boolean, source string, sex string")
    names = STATE.output_columns()
    wide = {r.id: [r[n] for n in names] for r in STATE.transform(rows, ["id"]).collect()}
    encoded = {r.id: r for r in STATE.encode(rows, ["id"]).collect()}
    assert {i: r.features.toArray().tolist() for i, r in encoded.items()} == wide
    assert [(encoded[i].source__level, encoded[i].sex__level) for i in (1, 2, 3, 4)] == [(2, 0), (1, 1), (4, 2), (0, 2)]
    assert STATE.transform(rows, only=["age", "source__home__2"]).columns == ["age", "source__home__2"]


def test_matrix_does_not_widen_with_levels(spark):
    texts = [f"text {i:04d}" for i in range(3000)]
    state = FeatureState({"age": (50.0, 40.0, 10.0)}, {}, {"source": texts})
    encoded = state.encode(spark.createDataFrame([(60, texts[7])], "age int, source string"))
    assert encoded.columns == ["age__missing", "age", "source__missing", "source__level", "features"]
    row = encoded.first()
    assert row.features.size == 3003 and list(row.features.indices) == [1, 10]


@pytest.mark.parametrize("family", ["random_forest", "boosted_trees"])
def test_trees_work_on_columns_that_can_fill_a_leaf(spark, tmp_path, family):
    rng = np.random.default_rng(3)
    levels = [f"text {i:03d}" for i in range(200)]
    state = FeatureState({"age": (0.0, 0.0, 1.0)}, {}, {"source": ["home", *levels]})
    rows = [(float(a), levels[i] if i < 200 else "home" if i % 2 else "other", bool(a + i % 2 > 0.5))
            for i, a in enumerate(rng.normal(0, 1, 600))]
    train = state.encode(spark.createDataFrame(rows, "age double, source string, target boolean"), ["target"])
    names = state.output_columns()
    model = models.fit_family(family, train, names, params={"trees": 5, "rounds": 3})
    assert models.columns_read(model, names)[1] == ["age", "source__home"]
    found = dict(models.importance_rows(model, names))
    assert list(found) == names and np.isclose(sum(found.values()), 1) and found["source__home"] > 0
    model.write().save(f"{tmp_path}/model")
    again = MODEL_CLASSES[family].load(f"{tmp_path}/model")
    assert models.predict(again, train).collect() == models.predict(model, train).collect()


def test_training_rows_are_dealt_out_evenly(spark):
    least, most = models.TRAINING_ROWS_PER_TASK
    cores = spark.sparkContext.defaultParallelism

    def parts(n: int) -> list[int]:
        uneven = spark.range(n, numPartitions=1).unionByName(spark.range(0, numPartitions=50))
        return models.dealt_out(uneven, n).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()

    assert parts(100) == [100]
    sizes = parts(cores * least)
    assert len(sizes) == cores and max(sizes) - min(sizes) <= cores
    assert models.dealt_out(spark.range(1), 3 * cores * most).rdd.getNumPartitions() == 3 * cores


def test_no_core_waits_for_a_last_part_of_the_training_rows(spark):
    cores, most = spark.sparkContext.defaultParallelism, models.TRAINING_ROWS_PER_TASK[1]
    assert cores > 1
    assert models.dealt_out(spark.range(1), cores * most + 1).rdd.getNumPartitions() == 2 * cores
