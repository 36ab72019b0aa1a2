"""Splits of whole groups in order of time."""

from pyspark.sql import functions as F

from wardflow.operators import splits


def test_rows_are_computed_once_for_a_split(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def patient(i):
        computed.add(1)
        return i // 2

    day = F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(int(id)) AS admission_datetime")
    rows = spark.range(20).select("id", patient.asNondeterministic()("id").alias("patient_id"), day)
    found = {r.id: r.split for r in splits.split_grouped_temporal(rows).collect()}
    assert found == {i: "train" if i < 12 else "validation" if i < 16 else "test" for i in range(20)}
    assert computed.value == 20
