"""A delivery of source tables is accepted as a whole or not at all."""

import os

import pytest
from support import data_root

from wardflow.plans import deliveries
from wardflow.sources.sinks import current_version
from wardflow.sources.tables import CLINICAL_TABLES, read_source


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Two deliveries of the small odd tables: all rows, and all but some wards with the rest stored twice."""
    root, odd = tmp_path_factory.mktemp("deliveries"), os.path.join(data_root(), "odd")
    for name in CLINICAL_TABLES:
        rows = read_source(spark, odd, name)
        rows.coalesce(1).write.parquet(f"{root}/whole/{name}.parquet")
        if name == "workforce":
            kept = rows.where("ward_id <> 'WARD-0001'")
            rows = kept.unionByName(kept)
        rows.repartition(3).write.parquet(f"{root}/other/{name}.parquet")
    for name in ("whole", "other"):
        deliveries.write_delivery_manifest(spark, f"{root}/{name}")
    return str(root), {name: read_source(spark, odd, name) for name in CLINICAL_TABLES}


def test_report_of_changes(spark, folders, tmp_path):
    root, tables = folders
    store = str(tmp_path / "store")
    first = {r.table_name: r for r in deliveries.accept_delivery(spark, f"{root}/whole", store).collect()}
    for name, rows in tables.items():
        n = rows.count()
        assert tuple(first[name])[1:] == (0, n, n, 0, n > 0)
    second = {r.table_name: r for r in deliveries.accept_delivery(spark, f"{root}/other", store).collect()}
    n, kept = tables["workforce"].count(), tables["workforce"].where("ward_id <> 'WARD-0001'").count()
    assert tuple(second["workforce"])[1:] == (n, 2 * kept, kept, n - kept, True)
    # Other files and another row order are no change.
    assert [name for name, r in second.items() if r.changed] == ["workforce"]
    assert current_version(spark, store)["folder"] == f"{root}/other"
    assert deliveries.accept_delivery(spark, f"{root}/other", store).where("changed").isEmpty()


def test_a_changed_file_refuses_the_delivery(spark, folders, tmp_path):
    root, tables = folders
    store, late = str(tmp_path / "store"), str(tmp_path / "late")
    deliveries.accept_delivery(spark, f"{root}/whole", store)
    for name, rows in tables.items():
        rows.coalesce(1).write.parquet(f"{late}/{name}.parquet")
    deliveries.write_delivery_manifest(spark, late)
    tables["patients"].limit(1).write.mode("append").parquet(f"{late}/patients.parquet")
    with pytest.raises(ValueError, match="patients.* is unexpected"):
        deliveries.accept_delivery(spark, late, store)
    assert current_version(spark, store)["folder"] == f"{root}/whole"
