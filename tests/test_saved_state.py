"""What jobs save is checked when it is read back: source manifests and scoring bundles."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wardflow.operators import models
from wardflow.operators.features import FeatureState
from wardflow.plans import publishing
from wardflow.plans.modelling import load_bundle, save_bundle


def test_changed_and_missing_source_files_fail(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / "patients.parquet" / f"part={name}").mkdir(parents=True)
        pq.write_table(pa.table({"x": [1, 2]}), tmp_path / "patients.parquet" / f"part={name}" / "rows.parquet")
    check = lambda: publishing.verify_source_checksums(spark, str(tmp_path), tables=("patients",))
    assert {r.status for r in check().collect()} == {"ok"}
    file = next((tmp_path / "patients.parquet" / "part=a").glob("*.parquet"))
    content = file.read_bytes()
    file.write_bytes(content + b"x")
    with pytest.raises(ValueError, match="changed"):
        check()
    file.rename(file.with_suffix(".moved"))
    with pytest.raises(ValueError, match="missing"):
        check()


def test_saved_bundle_scores_alike_and_a_changed_one_is_refused(spark, tmp_path):
    state = FeatureState({"age": (50.0, 50.0, 10.0)}, {}, {})
    rows = spark.range(400).select(((F.col("id") % 70 - 35) / 10).alias("age"), (F.col("id") % 70 > 40).cast("int").alias("target"))
    names = state.output_columns()
    train = models.assemble(state.transform(rows, keep=["target"]), names)
    model = models.fit_family("logistic", train, names)
    scored = models.predict(model, train, "p").withColumn("label", F.col("target"))
    _, calibrators, _ = models.fit_calibrators(scored)

    class Run:
        feature_names = names

    Run.state = state
    fitted = {"model": model, "calibrator": calibrators["sigmoid"], "calibration": "sigmoid", "threshold": 0.4}
    path = save_bundle(spark, Run, "logistic", fitted, {}, f"{tmp_path}/bundle")
    again = load_bundle(spark, path)
    before = calibrators["sigmoid"].apply(scored, "p", "c").select("c").collect()
    after = again.calibrator.apply(models.predict(again.model, train, "p"), "p", "c")
    assert after.select("c").collect() == before and again.threshold == 0.4
    text = spark.read.text(path + "/meta").first()[0].replace("50.0", "51.0")
    spark.createDataFrame([(text,)], "meta string").write.text(f"{tmp_path}/other/meta")
    for part in ("model", "calibrator"):
        (tmp_path / "other" / part).symlink_to(tmp_path / "bundle" / part)
    with pytest.raises(ValueError, match="fingerprint"):
        load_bundle(spark, f"{tmp_path}/other")
