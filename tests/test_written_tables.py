"""Tables that jobs write, and inputs that they refuse by their columns."""

import pytest

from wardflow.plans import modelling
from wardflow.plans.monitoring import WINDOW_SCHEMA, MonitoringRun, alerts_from_sections, perturb
from wardflow.sources.sinks import stored, write_dataset


def test_rows_are_stored_apart_and_read_back_unchanged(spark):
    rows = spark.createDataFrame([(True, 1), (False, 2), (None, 3)], "kept boolean, x int")
    back = stored(rows, "apart", apart_by="kept")
    assert back.columns == rows.columns
    assert sorted(back.collect(), key=lambda r: r.x) == rows.collect()
    assert all("/kept=" in file for file in back.inputFiles())


def test_windows_without_a_declared_column_are_invalid(spark, tmp_path):
    row = ("a1", "2025-01", "v1", 0.4, None, 50, 2, 3, 0.9, "NR-EAST", "emergency", "cardiac")
    windows = perturb(spark.createDataFrame([row], WINDOW_SCHEMA), "drop_column")
    run = MonitoringRun(spark, str(tmp_path), windows=windows)
    assert [tuple(r) for r in run.decisions.collect()] == [("2025-01", 1, 0, "invalid_window")]
    assert [(r.section, r.severity) for r in alerts_from_sections(run.section_status).collect()] == [
        ("schema", "critical")]


@pytest.fixture
def matrix(spark):
    rows = [(f"a{i}", f"p{i}", None, split, i % 2 == 0, i / 3) for i, split in
            enumerate(["train", "train", "validation", "test"])]
    return spark.createDataFrame(rows, "admission_id string, patient_id string, admission_datetime timestamp, "
                                       "split string, target boolean, age double")


def test_features_targets_and_identifiers_are_written_per_split(spark, tmp_path, matrix):
    modelling.write_split_tables(matrix, ["age"], str(tmp_path))
    for name, columns in (("features", ["admission_id", "age"]), ("targets", ["admission_id", "target"]),
                          ("identifiers", ["admission_id", "patient_id", "admission_datetime"])):
        back = spark.read.parquet(f"{tmp_path}/{name}/split=train")
        assert back.columns == columns and back.count() == 2


def test_split_with_another_column_is_found(spark, tmp_path, matrix):
    write_dataset(matrix, f"{tmp_path}/matrix")
    assert modelling.same_columns_check(spark, f"{tmp_path}/matrix").first().passed
    matrix.drop("split").withColumn("more", matrix.age).write.mode("append").parquet(f"{tmp_path}/other/split=test")
    matrix.where("split != 'test'").write.partitionBy("split").mode("append").parquet(f"{tmp_path}/other")
    assert tuple(modelling.same_columns_check(spark, f"{tmp_path}/other").first())[1:] == (1, False)
