"""Raw-layer ingestion with provenance, and source checksum verification.

Provenance columns come from Parquet's hidden `_metadata` column (file name
and row index) and from the `binaryFile` source, which hashes each file's
bytes in parallel, one task per file.  `binaryFile` loads a whole file into
one row, so it suits files up to 2 GB; larger datasets are stored as many
smaller part files anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.tables import SOURCE_SCHEMAS, require_columns, table_path


def place_below(path: str, file: Column) -> Column:
    """A file's path from the last part of ``path`` on, so that equal names in two folders differ."""
    top = path.rstrip("/").rpartition("/")[2]
    return F.concat(F.lit(top), F.substring_index(file, "/" + top, -1))


def file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """One row per Parquet file under ``path``: its place below that folder and the SHA-256 of its bytes."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(path))
    return files.select(place_below(path, F.col("path")).alias("file_name"),
                        F.sha2("content", 256).alias("sha256"), F.col("length").alias("bytes"))


def ingest_with_provenance(spark: SparkSession, data_dir: str, table: str, run_id: str,
                           dataset_version: str, config_fingerprint: str) -> DataFrame:
    """Source rows with their declared columns and six provenance columns.

    The file's own schema is kept (no casts) and checked against the
    declared schema: a missing declared column fails, extra columns are dropped.
    """
    path = table_path(data_dir, table)
    raw = spark.read.parquet(path)
    declared = SOURCE_SCHEMAS[table].fieldNames()
    require_columns(raw, declared, f"source table {table}")
    rows = raw.select(*declared, F.col("_metadata.file_name").alias("_source_file"),
                      (F.col("_metadata.row_index") + 1).alias("_source_row_number"),
                      place_below(path, F.col("_metadata.file_path")).alias("_place"))
    sums = file_checksums(spark, path).select(F.col("file_name").alias("_f"), F.col("sha256").alias("_source_sha256"))
    return rows.join(sums, F.col("_place") == F.col("_f"), "left").select(
        *declared, "_source_file", "_source_row_number",
        F.lit(run_id).alias("_run_id"), F.lit(dataset_version).alias("_dataset_version"),
        F.lit(config_fingerprint).alias("_config_fingerprint"), "_source_sha256")


def source_manifest(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> DataFrame:
    """Manifest of the current source files: table, file name and SHA-256."""
    parts = [file_checksums(spark, table_path(data_dir, t)).select(F.lit(t).alias("table_name"), "*")
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def verify_checksums(current: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare current files with a manifest: one row per file in either, with
    status ok, changed, missing (in the manifest only) or unexpected."""
    m = manifest.select("table_name", "file_name", F.col("sha256").alias("expected_sha256"))
    c = current.select("table_name", "file_name", F.col("sha256").alias("actual_sha256"))
    j = m.join(c, ["table_name", "file_name"], "full")
    status = (F.when(F.col("actual_sha256").isNull(), "missing")
              .when(F.col("expected_sha256").isNull(), "unexpected")
              .when(F.col("actual_sha256") == F.col("expected_sha256"), "ok").otherwise("changed"))
    return j.withColumn("status", status)


def assert_verified(result: DataFrame) -> None:
    bad = result.where(F.col("status").isin("missing", "changed")).limit(20).collect()
    if bad:
        raise ValueError("source files failed verification: "
                         + ", ".join(f"{r['table_name']}/{r['file_name']}={r['status']}" for r in bad))
