"""Incremental upkeep of a published modelling source.

The published table lies in one folder per admission month.  Beside it lies a mark
for every key of every source table.  A refresh compares these marks with a new
extract, follows the changed keys to the admissions they can affect, rebuilds only
those and rewrites only the months in which one really changed.  A new version names
the folders of all months, so readers see the old table or the new one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.columns import context_key
from wardflow.operators.curate import MODEL_SOURCE_COLUMNS
from wardflow.plans.curated import CuratedBuild
from wardflow.sources.sinks import current_version, publish_version, stored

NOT_COMPARED = ("dataset_version", "build_id")
MONTH = "month"
CHANGE_COLUMNS = ("admission_id", "change", "old_eligibility", "new_eligibility", "old_target", "new_target")


def source_marks(build: CuratedBuild) -> DataFrame:
    """(source, key, mark) of everything that the modelling source is built from.

    A mark covers all rows of its key and which of them comes first.
    """
    def marks(name: str, key: Column, ordered: bool = False) -> DataFrame:
        table = build.source(name, with_position=ordered)
        row = F.xxhash64(*[c for c in table.columns if not c.startswith("_source")])
        parts = [F.count("*"), F.sum(row.cast("decimal(38,0)"))]
        if ordered:
            parts.append(F.min_by(row, F.struct("_source_file", "_source_row")))
        return table.groupBy(key.alias("key")).agg(F.xxhash64(*parts).alias("mark")).select(
            F.lit(name).alias("source"), "key", "mark")

    ward_day = context_key("ward_id", "record_date")
    return reduce(DataFrame.unionByName, [
        marks("patients", F.col("patient_id"), True), marks("admissions", F.col("admission_id"), True),
        marks("outcomes", F.col("admission_id"), True), marks("diagnoses", F.col("admission_id")),
        marks("ward_capacity", ward_day), marks("workforce", ward_day),
        marks("quality_issues", F.col("record_identifier"))])


def affected_admissions(changed: DataFrame, build: CuratedBuild, published: DataFrame) -> DataFrame:
    """Distinct ids of all admissions, old or new, whose modelling row can depend on a changed (source, key)."""
    def keys(*sources: str) -> DataFrame:
        return changed.where(F.col("source").isin(*sources, "quality_issues")).select("key").distinct()

    linked = ("admission_id", "patient_id", "ward_id", "admission_datetime")
    known = build.source("admissions").select(*linked).unionByName(published.select(*linked))
    ward_day = context_key("ward_id", F.to_date("admission_datetime"))
    return reduce(DataFrame.unionByName, [
        keys("admissions", "outcomes", "diagnoses").select(F.col("key").alias("admission_id")),
        known.join(keys("patients"), F.col("patient_id") == F.col("key"), "left_semi").select("admission_id"),
        known.join(keys("ward_capacity", "workforce"), ward_day == F.col("key"), "left_semi").select("admission_id"),
        # A ledger entry can also concern one diagnosis of an admission.
        build.source("diagnoses").join(keys(), F.col("diagnosis_id") == F.col("key"), "left_semi").select("admission_id"),
    ]).where("admission_id IS NOT NULL").distinct()


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per admission whose modelling row differs, with both months; NULL equals NULL."""
    compared = F.struct(*[c for c in MODEL_SOURCE_COLUMNS if c not in NOT_COMPARED])

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("admission_id", compared.alias(f"{name}_row"), _month().alias(f"{name}_month"),
                           F.col("source_eligibility").alias(f"{name}_eligibility"), F.col("target").alias(f"{name}_target"))

    both = side(old, "old").join(side(new, "new"), "admission_id", "full")
    change = F.when(F.col("old_row").isNull(), "added").when(F.col("new_row").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old_row").eqNullSafe(F.col("new_row"))).select(
        "admission_id", change.alias("change"), *CHANGE_COLUMNS[2:], "old_month", "new_month")


def _month() -> Column:
    return F.date_format("admission_datetime", "yyyy-MM")


def _write_months(rows: DataFrame, root: str, version: int) -> dict[str, str]:
    """Write one folder a month and return them by month."""
    path = f"{root}/rows-{version:08d}"
    rows = stored(rows.withColumn(MONTH, _month()), "refreshed-rows")
    rows.repartitionByRange(MONTH, "admission_id").write.mode("errorifexists").partitionBy(MONTH).parquet(path)
    return {r[0]: f"{path}/{MONTH}={r[0]}" for r in rows.select(MONTH).distinct().collect()}


def read_published(spark: SparkSession, root: str, months: set[str] | None = None) -> DataFrame:
    """The current modelling source under ``root``, or some months of it."""
    version = current_version(spark, root)
    schema = ", ".join(version["schema"])
    folders = [folder for month, folder in sorted(version["months"].items()) if months is None or month in months]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def publish_model_source(build: CuratedBuild, root: str) -> None:
    """Build the whole modelling source and publish it as the first version under ``root``."""
    source = build.model_source
    months = _write_months(source, root, 1)
    source_marks(build).write.mode("errorifexists").parquet(f"{root}/marks-{1:08d}")
    publish_version(build.spark, root, {"number": 1, "months": months, "marks": f"{root}/marks-{1:08d}",
                                        "schema": [f"{f.name} {f.dataType.simpleString()}" for f in source.schema]})


def refresh_model_source(build: CuratedBuild, root: str) -> DataFrame:
    """Bring the table published under ``root`` up to date with a new extract and report the changed admissions.

    Months without a changed admission keep their files.  Where no source row
    changed, nothing is written and no row returned.
    """
    spark, version = build.spark, current_version(build.spark, root)
    if version is None:
        raise FileNotFoundError(f"no modelling source is published under {root}")
    marks = stored(source_marks(build), "marks")
    old_marks = spark.read.schema(marks.schema).parquet(version["marks"])
    # A mark on one side only, or another mark, is a change.
    changed = stored(old_marks.unionByName(marks).groupBy("source", "key", "mark").count().where("count = 1")
                     .select("source", "key").distinct(), "changed-keys")
    nothing = spark.createDataFrame([], "admission_id string, change string, old_eligibility string, "
                                        "new_eligibility string, old_target boolean, new_target boolean")
    if changed.isEmpty():
        return nothing
    published = read_published(spark, root)
    affected = stored(affected_admissions(changed, build, published), "affected-admissions")
    new = stored(build.restricted_to(affected).model_source, "rebuilt-admissions")
    changes = stored(row_changes(published.join(affected, "admission_id", "left_semi"), new), "changes")
    touched = {r[0] for side in ("old_month", "new_month") for r in changes.select(side).distinct().collect()} - {None}
    number, months = version["number"] + 1, dict(version["months"])
    if touched:
        kept = read_published(spark, root, touched).join(changes.select("admission_id"), "admission_id", "left_anti")
        fresh = new.join(changes.select("admission_id"), "admission_id", "left_semi")
        months = {m: f for m, f in months.items() if m not in touched} | _write_months(
            kept.unionByName(fresh), root, number)
    marks.write.mode("errorifexists").parquet(f"{root}/marks-{number:08d}")
    publish_version(spark, root, version | {"number": number, "months": months, "marks": f"{root}/marks-{number:08d}"})
    return changes.select(*CHANGE_COLUMNS)
