"""A refreshed modelling source equals a full build, and only months with changes are rewritten."""

import pytest
from support import scale_dir

from wardflow.operators.curate import MODEL_SOURCE_COLUMNS
from wardflow.plans import refresh
from wardflow.plans.curated import CuratedBuild
from wardflow.sources.sinks import current_version


def rows(df):
    return sorted(map(repr, df.select(*MODEL_SOURCE_COLUMNS).collect()))


@pytest.mark.parametrize("only", [
    {"admissions": "admission_datetime < timestamp_ntz '2025-11-20'",
     "outcomes": "discharge_datetime < timestamp_ntz '2025-11-20'"},
    {"patients": "age < 80", "diagnoses": "diagnosis_complexity <> 'high'", "quality_issues": "seed < 0"},
    {"admissions": "ward_id <> 'WARD-0001'", "workforce": "record_date <> date '2025-03-03'"},
], ids=["later rows", "other tables", "a ward and a day"])
def test_refresh_equals_a_full_build(spark, tmp_path, only):
    data, root = scale_dir("sf0.001"), f"{tmp_path}/source"
    before, now = CuratedBuild(spark, data, rows=only), CuratedBuild(spark, data)
    refresh.publish_model_source(before, root)
    first = current_version(spark, root)
    old = {r.admission_id: r for r in refresh.read_published(spark, root).collect()}
    changes = refresh.refresh_model_source(now, root).collect()
    new = {r.admission_id: r for r in now.model_source.collect()}
    assert rows(refresh.read_published(spark, root)) == rows(now.model_source)
    want = {a: "added" if a not in old else "removed" if a not in new else "changed"
            for a in old.keys() | new.keys() if old.get(a) != new.get(a)}
    assert {r.admission_id: r.change for r in changes} == want and want
    for r in changes:
        assert r.old_target == (old[r.admission_id].target if r.admission_id in old else None)
        assert r.new_eligibility == (new[r.admission_id].source_eligibility if r.admission_id in new else None)

    # Months without a change keep their folders, and a second run changes nothing.
    touched = {f"{side[a].admission_datetime:%Y-%m}" for a in want for side in (old, new) if a in side}
    second = current_version(spark, root)
    assert {m for m, folder in second["months"].items() if first["months"].get(m) != folder} <= touched
    assert all(second["months"][m] == folder for m, folder in first["months"].items() if m not in touched)
    assert refresh.refresh_model_source(now, root).collect() == []
    assert current_version(spark, root) == second


def test_removed_admissions_leave_the_published_source(spark, tmp_path):
    data, root = scale_dir("sf0.001"), f"{tmp_path}/source"
    fewer = CuratedBuild(spark, data, rows={"admissions": "month(admission_datetime) <> 5"})
    refresh.publish_model_source(CuratedBuild(spark, data), root)
    assert {r.change for r in refresh.refresh_model_source(fewer, root).collect()} == {"removed"}
    assert rows(refresh.read_published(spark, root)) == rows(fewer.model_source)
