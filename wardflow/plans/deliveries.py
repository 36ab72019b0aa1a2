"""Acceptance of new deliveries of the source tables.

A delivery is a folder with one Parquet table per source and a manifest of its files.
The current delivery of a store is named by its latest version, so all tables change
hands at once or not at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.provenance import source_manifest, verify_checksums
from wardflow.sources.sinks import current_version, publish_version, stored
from wardflow.sources.tables import CLINICAL_TABLES, SOURCE_SCHEMAS, read_source

MANIFEST_SCHEMA = "table_name string, file_name string, sha256 string, bytes long"


def write_delivery_manifest(spark: SparkSession, folder: str) -> None:
    """Write the manifest of a finished delivery into its folder."""
    source_manifest(spark, folder, CLINICAL_TABLES).write.mode("errorifexists").json(f"{folder}/manifest")


def check_delivery(spark: SparkSession, folder: str) -> None:
    """Fail unless the files of a delivery are exactly those of its manifest."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest")
    files = verify_checksums(source_manifest(spark, folder, CLINICAL_TABLES), manifest)
    wrong = files.where("status <> 'ok'").limit(20).collect()
    if wrong:
        raise ValueError("delivery refused: " + ", ".join(f"{r.table_name}/{r.file_name} is {r.status}" for r in wrong))


def table_changes(name: str, current: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of both tables and how many whole rows only one of them holds; repeats count, NULL equals NULL."""
    columns = SOURCE_SCHEMAS[name].names

    def side(rows: DataFrame, is_new: int) -> DataFrame:
        return rows.select(*columns, F.lit(is_new).alias("_new"), F.lit(1 - is_new).alias("_current"))

    counts = side(current, 0).unionByName(side(new, 1)).groupBy(*columns).agg(
        F.sum("_new").alias("_new"), F.sum("_current").alias("_current"))
    more = F.col("_new") - F.col("_current")
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for n, c in {
        "current_rows": F.col("_current"), "new_rows": F.col("_new"), "added_rows": F.greatest(more, F.lit(0)),
        "removed_rows": F.greatest(-more, F.lit(0))}.items()])
    return totals.select(F.lit(name).alias("table_name"), "*",
                         (F.col("added_rows") + F.col("removed_rows") > 0).alias("changed"))


def accept_delivery(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Check a delivery, report per table what it adds and removes, and make it the current one of ``store``.

    A delivery with a missing, changed or unlisted file is refused as a whole and the
    current one stays.  The first delivery of a store adds all its rows.
    """
    check_delivery(spark, folder)
    version = current_version(spark, store)

    def current(name: str) -> DataFrame:
        if version is None:
            return spark.createDataFrame([], SOURCE_SCHEMAS[name])
        return read_source(spark, version["folder"], name)

    report = stored(reduce(DataFrame.unionByName, [
        table_changes(name, current(name), read_source(spark, folder, name)) for name in CLINICAL_TABLES]),
        "delivery-report")
    publish_version(spark, store, {"folder": folder, "manifest": f"{folder}/manifest"})
    return report
