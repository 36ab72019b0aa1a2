"""Build, publish and serve the curated database, and keep outcomes current.

``build_curated_database`` writes every layer of one build (raw with
provenance, staged, quality, curated, metadata) into a private staging
folder and publishes it by renaming that folder to ``builds/<build_id>``,
then writes a ``_PUBLISHED`` marker: readers only trust builds with the
marker, so a half-written build is never seen.  Checks run on the
published layers, and a failing check marks the build and (in strict mode)
fails the job after publishing.

``merge_late_outcomes`` keeps a curated outcomes table with one row per
admission: the row that comes first in source order.  A late batch rewrites
only the buckets of the table in which a row changes.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import curate
from wardflow.operators.ordering import global_position
from wardflow.plans.curated import DATASET_VERSION, CuratedBuild
from wardflow.sources.keyed_table import KeyedTable
from wardflow.sources.provenance import assert_verified, source_manifest, verify_checksums
from wardflow.sources.provenance import ingest_with_provenance as ingest
from wardflow.sources.sinks import new_run_dir, shared_root, stored
from wardflow.sources.tables import CLINICAL_TABLES, SOURCE_KEYS, read_source

SOURCE_TABLES = CLINICAL_TABLES + ("quality_issues",)

# Curated views that may be served, with the key they are ordered by.
VIEW_KEYS: dict[str, tuple[str, ...]] = {
    "trusted_patient_admissions": ("admission_id",),
    "admission_diagnosis_summary": ("admission_id",),
    "daily_ward_context": ("ward_id", "record_date"),
    "admission_ward_context": ("admission_id",),
    "governed_outcomes": ("admission_id",),
    "model_source_view": ("admission_id",),
}
DEFAULT_LIMIT, MAX_LIMIT = 100, 1000

# Declared relationships between source tables: (child, column, parent, column).
RELATIONSHIPS = (
    ("admissions", "patient_id", "patients", "patient_id"),
    ("diagnoses", "admission_id", "admissions", "admission_id"),
    ("outcomes", "admission_id", "admissions", "admission_id"),
    ("admissions", "ward_id", "ward_capacity", "ward_id"),
    ("workforce", "ward_id", "ward_capacity", "ward_id"),
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not publish {src} as {dst}")


def _touch(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


# --- source checksums -------------------------------------------------------

def write_manifest(spark: SparkSession, data_dir: str, path: str,
                   tables: Sequence[str] = CLINICAL_TABLES) -> DataFrame:
    manifest = source_manifest(spark, data_dir, tuple(tables))
    manifest.write.mode("errorifexists").json(path)
    return spark.read.schema(manifest.schema).json(path)


def verify_source_checksums(spark: SparkSession, data_dir: str, manifest_path: str | None = None,
                            tables: Sequence[str] = CLINICAL_TABLES) -> DataFrame:
    """Compare the source files with the manifest of their folder and fail on a
    missing or changed file.  The first run writes the manifest; by default it
    stays in the shared folder, so later runs compare with that state.
    Returns one row per file with its status."""
    name = hashlib.sha256(f"{data_dir.rstrip('/')} {' '.join(tables)}".encode()).hexdigest()[:16]
    manifest_path = manifest_path or f"{shared_root(spark)}/manifests/{name}"
    if _exists(spark, manifest_path):
        manifest = spark.read.schema("table_name string, file_name string, sha256 string, bytes long").json(
            manifest_path)
    else:
        manifest = write_manifest(spark, data_dir, manifest_path, tables)
    # Stored, not cached: a cached plan would answer the next call without reading the files again.
    result = stored(verify_checksums(source_manifest(spark, data_dir, tuple(tables)), manifest), "verified")
    assert_verified(result)
    return result.select("table_name", "file_name", "expected_sha256", "actual_sha256", "status")


# --- curated build ----------------------------------------------------------

def metadata_tables(spark: SparkSession, build: CuratedBuild, build_id: str) -> dict[str, DataFrame]:
    """Dataset, column, relationship and lineage metadata of one build."""
    datasets, columns = [], []
    for t in SOURCE_TABLES:
        schema = build.source(t).schema
        datasets.append((t, "raw", ",".join(SOURCE_KEYS.get(t, ())), build_id))
        columns += [(t, i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    for v in VIEW_KEYS:
        datasets.append((v, "curated", ",".join(VIEW_KEYS[v]), build_id))
    lineage = [(t, "raw", f"staged_{t}") for t in CLINICAL_TABLES]
    lineage += [("staged_patients", "staged", "trusted_patient_admissions"),
                ("staged_admissions", "staged", "trusted_patient_admissions"),
                ("staged_diagnoses", "staged", "admission_diagnosis_summary"),
                ("staged_ward_capacity", "staged", "daily_ward_context"),
                ("staged_workforce", "staged", "daily_ward_context"),
                ("trusted_patient_admissions", "curated", "admission_ward_context"),
                ("daily_ward_context", "curated", "admission_ward_context"),
                ("staged_outcomes", "staged", "governed_outcomes"),
                ("admission_ward_context", "curated", "model_source_view"),
                ("admission_diagnosis_summary", "curated", "model_source_view"),
                ("governed_outcomes", "curated", "model_source_view")]
    return {
        "datasets": spark.createDataFrame(datasets, "dataset string, layer string, key string, build_id string"),
        "columns": spark.createDataFrame(columns, "dataset string, position int, column_name string, type string"),
        "relationships": spark.createDataFrame(
            list(RELATIONSHIPS), "child string, child_column string, parent string, parent_column string"),
        "lineage": spark.createDataFrame(lineage, "source string, source_layer string, target string"),
    }


def curated_views(build: CuratedBuild) -> dict[str, DataFrame]:
    spark, d = build.spark, build.data_dir
    outcomes = curate.governed_outcomes(read_source(spark, d, "outcomes"), build.issues)
    return {
        "trusted_patient_admissions": build.trusted.drop("_source_file", "_source_row"),
        "admission_diagnosis_summary": build.diagnosis_summary,
        "daily_ward_context": build.daily_context,
        "admission_ward_context": build.admission_context,
        "governed_outcomes": outcomes.drop("_source_file", "_source_row"),
        "model_source_view": build.model_source,
    }


def rejected_records(build: CuratedBuild) -> DataFrame:
    """Source rows held back by quarantine, with the reason."""
    q = curate.quarantine_records(build.issues)
    parts = []
    for table, key in (("patients", "patient_id"), ("admissions", "admission_id"), ("diagnoses", "diagnosis_id")):
        keys = q.where(F.col("dataset") == table).select(F.col("record_identifier").alias("_k"), "issue_type").distinct()
        src = build.source(table, True)
        hit = src.join(keys, F.col(key) == F.col("_k"), "inner")
        parts.append(hit.select(F.lit(table).alias("dataset"), F.col(key).alias("record_identifier"), "issue_type",
                                "_source_file", "_source_row"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_summary(spark: SparkSession, layers: Mapping[str, DataFrame], ledger: DataFrame,
                  diagnoses: DataFrame) -> DataFrame:
    ms = layers["model_source_view"]
    dup = ms.groupBy("admission_id").count().where(F.col("count") > 1).count()
    orphan_ids = ledger.where(F.col("issue_type") == "orphan_diagnosis").select(
        F.col("record_identifier").alias("_d"))
    orphans = orphan_ids.join(diagnoses.select(F.col("diagnosis_id").alias("_d")).distinct(), "_d").count()
    untreated = ledger.where(F.col("treatment").isNull()).count()
    stats = ms.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("context_available")).alias("no_ctx")).first()
    rows = [("duplicate_admissions_in_curated", dup, 0), ("quarantined_orphan_diagnoses", orphans, 0),
            ("untreated_issues", untreated, 0), ("unmatched_context_admissions", stats["no_ctx"], None),
            ("curated_admissions", stats["n"], None)]
    out = spark.createDataFrame(rows, "check_name string, observed bigint, expected bigint")
    return out.withColumn("passed", F.when(F.col("expected").isNotNull(), F.col("observed") == F.col("expected")))


def build_curated_database(spark: SparkSession, data_dir: str, build_id: str | None = None,
                           dataset_version: str = DATASET_VERSION, strict: bool = False) -> DataFrame:
    """Verify, ingest, stage, quarantine, curate and check all source tables,
    publish the build atomically under ``builds/<build_id>`` and return the
    check summary.  With ``strict`` a failed check raises after publishing."""
    build_id = build_id or f"build-{uuid.uuid4().hex[:12]}"
    root = shared_root(spark)
    final = f"{root}/builds/{build_id}"
    if _exists(spark, final):
        raise FileExistsError(f"build {build_id} is already published")
    staging = f"{root}/builds/_staging-{uuid.uuid4().hex[:12]}"
    verify_source_checksums(spark, data_dir)
    write_manifest(spark, data_dir, f"{staging}/metadata/source_manifest")
    build = CuratedBuild(spark, data_dir, dataset_version, build_id)

    for t in SOURCE_TABLES:
        ingest(spark, data_dir, t, build_id, dataset_version, "config-0001").write.parquet(f"{staging}/raw/{t}")
    staged = {
        "patients": build.source("patients"),
        "admissions": curate.stage_admissions(build.source("admissions"), build.issues),
        "diagnoses": build.source("diagnoses"),
        "outcomes": curate.governed_outcomes(build.source("outcomes"), build.issues),
        "ward_capacity": build.source("ward_capacity"),
        "workforce": build.source("workforce"),
    }
    for t, df in staged.items():
        df.write.parquet(f"{staging}/staged/{t}")
    ledger = curate.issue_ledger(build.issues)
    ledger.write.parquet(f"{staging}/quality/quality_issues")
    rejected_records(build).write.parquet(f"{staging}/quality/rejected_records")
    for name, df in curated_views(build).items():
        df.write.parquet(f"{staging}/curated/{name}")
    for name, df in metadata_tables(spark, build, build_id).items():
        df.write.parquet(f"{staging}/metadata/{name}")

    _rename(spark, staging, final)
    layers = {"model_source_view": spark.read.parquet(f"{final}/curated/model_source_view")}
    summary = check_summary(spark, layers, spark.read.parquet(f"{final}/quality/quality_issues"),
                            curate.summary_input(spark.read.parquet(f"{final}/staged/diagnoses"), build.issues))
    summary.write.parquet(f"{final}/metadata/check_summary")
    failed = summary.where(F.col("passed") == F.lit(False)).select("check_name").collect()
    status = {"build_id": build_id, "failed_checks": [r[0] for r in failed]}
    _touch(spark, f"{final}/_PUBLISHED", json.dumps(status))
    if failed and strict:
        raise ValueError(f"build {build_id} published with failed checks: {status['failed_checks']}")
    return spark.read.parquet(f"{final}/metadata/check_summary")


# --- serving a curated view -------------------------------------------------

def serve_view(view_df: DataFrame, view: str, columns: Sequence[str] | None = None,
               filters: Mapping[str, object] | None = None, limit: int = DEFAULT_LIMIT,
               order_by: Sequence[str] | None = None) -> DataFrame:
    """Chosen columns of an allow-listed view, ANDed equality filters, sorted
    and cut to at most MAX_LIMIT rows.  Unknown views or columns fail."""
    if view not in VIEW_KEYS:
        raise ValueError(f"unknown view {view}")
    cols = list(columns) if columns else list(view_df.columns)
    order = list(order_by) if order_by else list(VIEW_KEYS[view])
    unknown = [c for c in [*cols, *(filters or {}), *order] if c not in view_df.columns]
    if unknown:
        raise ValueError(f"unknown columns for {view}: {', '.join(unknown)}")
    limit = DEFAULT_LIMIT if not limit else min(int(limit), MAX_LIMIT)
    if limit < 0:
        raise ValueError("limit must not be negative")
    out = view_df
    for c, v in (filters or {}).items():
        out = out.where(F.lit(False) if v is None else (F.col(c) == F.lit(v)))
    return out.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(limit).select(*cols)


def query_view(spark: SparkSession, data_dir: str, view: str = "model_source_view",
               columns: Sequence[str] | None = ("admission_id", "source_eligibility", "target"),
               filters: Mapping[str, object] | None = None, limit: int = DEFAULT_LIMIT,
               order_by: Sequence[str] | None = None) -> DataFrame:
    if view not in VIEW_KEYS:
        raise ValueError(f"unknown view {view}")
    return serve_view(curated_views(CuratedBuild(spark, data_dir))[view], view, columns, filters, limit, order_by)


# --- late outcomes ------------------------------------------------------------

def merge_late_outcomes(spark: SparkSession, data_dir: str, late_share: float = 0.02,
                        table_path: str | None = None) -> DataFrame:
    """Load outcomes in two batches (the first 98% of source positions, then
    the late rest) into a curated outcomes table, merging each batch; the
    first batch is merged twice to show that a re-run changes nothing."""
    src = read_source(spark, data_dir, "outcomes", True)
    cut = int(src.count() * (1 - Fraction(str(late_share))))
    ranked = stored(global_position(src, ["_source_file", "_source_row"], name="_pos"), "outcome-batches")
    table = KeyedTable(spark, table_path or new_run_dir(spark, "curated_outcomes"), "admission_id")
    for batch in ("_pos < {}", "_pos < {}", "_pos >= {}"):
        table.merge(ranked.where(batch.format(cut)).drop("_pos"))
    return table.current().select("admission_id", "discharge_datetime", "length_of_stay_days",
                                  curate.governed_label(F.col("length_of_stay_days")).alias("governed_long_stay"))
