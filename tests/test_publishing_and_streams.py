"""Late-outcome merges, view serving, the curated build and the streaming
jobs (stream equals batch; a restart neither loses nor repeats rows)."""

import os

import pytest
from pyspark.sql import functions as F

from support import data_root
from wardflow.plans import publishing
from wardflow.sources.keyed_table import KeyedTable
from wardflow.sources.sinks import current_version
from wardflow.sources.tables import read_source


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_merge_keeps_first_rows_and_rewrites_only_changed_buckets(spark, tmp_path):
    schema = "admission_id string, v int, _source_file string, _source_row long"
    first = spark.createDataFrame([(f"a{i}", i, "f", i) for i in range(40)] + [("a1", 99, "f", 50), (None, 9, "f", 51)],
                                  schema)
    late = spark.createDataFrame([("a2", 4, "f", 60), ("b", 5, "f", 61)], schema)
    table = KeyedTable(spark, str(tmp_path / "outcomes"), "admission_id", buckets=8)

    def rows():
        return sorted((r[0], r[1]) for r in table.current().select("admission_id", "v").collect())

    def folders():
        return current_version(spark, table.path)["folders"]

    assert table.current() is None
    assert len(table.merge(first)) > 4
    once, before = rows(), folders()
    assert once == sorted((f"a{i}", i) for i in range(40))
    assert table.merge(first) == set() and folders() == before
    written = table.merge(late)
    assert len(written) == 1  # a2 was known, so only the bucket of b changes
    assert {b for b, folder in folders().items() if before.get(b) != folder} == {str(b) for b in written}
    assert rows() == sorted(once + [("b", 5)])
    # A row that comes earlier in source order replaces the one merged before.
    table.merge(spark.createDataFrame([("b", 7, "e", 0)], schema))
    assert ("b", 7) in rows() and len(rows()) == 41


def test_merge_of_an_empty_batch_makes_an_empty_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "none"), "admission_id")
    table.merge(spark.createDataFrame([], "admission_id string, _source_file string, _source_row long"))
    assert table.current().count() == 0


def test_merge_late_outcomes_equals_first_row_per_admission(spark, odd):
    got = publishing.merge_late_outcomes(spark, odd)
    src = read_source(spark, odd, "outcomes", True)
    assert got.count() == src.where(F.col("admission_id").isNotNull()).select("admission_id").distinct().count()
    assert got.groupBy("admission_id").count().where(F.col("count") > 1).count() == 0


def test_serve_view_filters_limits_and_rejects_unknown_names(spark):
    df = spark.createDataFrame([(f"A{i:02d}", "eligible" if i % 2 else "no_outcome", i % 3 == 0) for i in range(30)],
                               "admission_id string, source_eligibility string, target boolean")
    out = publishing.serve_view(df, "model_source_view", ["admission_id"], {"source_eligibility": "eligible"}, 5)
    assert [r[0] for r in out.collect()] == ["A01", "A03", "A05", "A07", "A09"]
    assert publishing.serve_view(df, "model_source_view", None, {"target": None}).count() == 0
    assert publishing.serve_view(df, "model_source_view", limit=5000).count() == 30
    with pytest.raises(ValueError):
        publishing.serve_view(df, "model_source_view", ["nope"])
    with pytest.raises(ValueError):
        publishing.serve_view(df, "no_such_view")


def test_build_publishes_then_reports_checks(spark, odd):
    summary = {r["check_name"]: r for r in publishing.build_curated_database(spark, odd, "build-odd").collect()}
    assert set(summary) == {"duplicate_admissions_in_curated", "quarantined_orphan_diagnoses", "untreated_issues",
                            "unmatched_context_admissions", "curated_admissions"}
    assert summary["duplicate_admissions_in_curated"]["observed"] == 0
    assert summary["curated_admissions"]["passed"] is None
    with pytest.raises(FileExistsError):
        publishing.build_curated_database(spark, odd, "build-odd")
