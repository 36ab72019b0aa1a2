"""Curated-database jobs over a directory of hospital source tables.

``CuratedBuild`` wires the operators of :mod:`wardflow.operators.curate` to
the source tables in a data directory, building each layer once per build
object (plans are lazy; nothing runs until a result is written or
collected).  The module-level functions are the jobs, each taking
``(spark, data_dir)`` and returning the job's result frame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.columns import temporal_columns
from wardflow.operators import curate, quality, splits
from wardflow.sources.sinks import new_run_dir, stored
from wardflow.sources.tables import CLINICAL_TABLES, SOURCE_SCHEMAS, first_per_key, read_source

DATASET_VERSION = "v1"
BUILD_ID = "build-0001"


class CuratedBuild:
    """Lazily built layers of one curated build.

    ``rows`` restricts source tables by SQL conditions, ``admission_ids`` the build to
    certain admissions.
    """

    def __init__(self, spark: SparkSession, data_dir: str, dataset_version: str = DATASET_VERSION,
                 build_id: str = BUILD_ID, issues: DataFrame | None = None, rows: dict[str, str] | None = None,
                 admission_ids: DataFrame | None = None):
        self.spark, self.data_dir = spark, data_dir
        self.dataset_version, self.build_id = dataset_version, build_id
        self._issues, self.rows, self.admission_ids = issues, rows or {}, admission_ids

    def source(self, name: str, with_position: bool = False) -> DataFrame:
        table = read_source(self.spark, self.data_dir, name, with_position)
        if name in self.rows:
            table = table.where(self.rows[name])
        if self.admission_ids is not None and "admission_id" in SOURCE_SCHEMAS[name].names and name in CLINICAL_TABLES:
            table = table.join(self.admission_ids, "admission_id", "left_semi")
        return table

    def restricted_to(self, admission_ids: DataFrame) -> CuratedBuild:
        return CuratedBuild(self.spark, self.data_dir, self.dataset_version, self.build_id, self._issues, self.rows,
                            admission_ids)

    @cached_property
    def issues(self) -> DataFrame:
        return self._issues if self._issues is not None else self.source("quality_issues")

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.source(t) for t in CLINICAL_TABLES}

    @cached_property
    def trusted(self) -> DataFrame:
        return curate.trusted_patient_admissions(
            self.source("patients", True), self.source("admissions", True), self.issues)

    @cached_property
    def diagnosis_summary(self) -> DataFrame:
        return curate.diagnosis_summary(self.source("diagnoses"), self.issues)

    @cached_property
    def daily_context(self) -> DataFrame:
        return curate.daily_ward_context(self.source("ward_capacity"), self.source("workforce"), self.issues)

    @cached_property
    def admission_context(self) -> DataFrame:
        return curate.admission_ward_context(self.trusted, self.daily_context)

    @cached_property
    def first_outcomes(self) -> DataFrame:
        return curate.first_governed_outcomes(self.source("outcomes", True))

    @cached_property
    def model_source(self) -> DataFrame:
        return curate.model_source(self.trusted, self.diagnosis_summary, self.daily_context,
                                   self.first_outcomes, self.dataset_version, self.build_id)

    @cached_property
    def assessed(self) -> DataFrame:
        return curate.apply_eligibility(self.model_source)

    @cached_property
    def eligible(self) -> DataFrame:
        return self.assessed.where(F.col("eligible"))

    @cached_property
    def grouped_split(self) -> DataFrame:
        return splits.split_grouped_temporal(self.eligible)


def ingest_with_provenance(spark: SparkSession, data_dir: str, run_id: str = "run-0001",
                           dataset_version: str = DATASET_VERSION,
                           config_fingerprint: str = "config-0001") -> DataFrame:
    """Write the raw admissions table, with the origin of every row."""
    from wardflow.sources.provenance import ingest_with_provenance as ingest
    return stored(ingest(spark, data_dir, "admissions", run_id, dataset_version, config_fingerprint), "raw/admissions")


def quality_issue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality issue table, with the treatment of every issue."""
    return stored(curate.issue_ledger(read_source(spark, data_dir, "quality_issues")), "quality/quality_issues")


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of records that the ledger holds back."""
    return stored(curate.quarantine_records(read_source(spark, data_dir, "quality_issues")), "quality/rejected_records")


def stage_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged admissions table."""
    return stored(curate.stage_admissions(read_source(spark, data_dir, "admissions"),
                                          read_source(spark, data_dir, "quality_issues")), "staged/admissions")


def governed_outcomes(spark: SparkSession, data_dir: str, cutoff_days: int = 7) -> DataFrame:
    out = curate.governed_outcomes(read_source(spark, data_dir, "outcomes"),
                                   read_source(spark, data_dir, "quality_issues"), cutoff_days)
    return out.select("admission_id", "discharge_datetime", "length_of_stay_days", "long_stay_flag",
                      "readmission_30d", "discharge_destination", "governed_long_stay", "flag_mismatch",
                      "quality_status")


def trusted_patient_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return CuratedBuild(spark, data_dir).trusted


def admission_diagnosis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return CuratedBuild(spark, data_dir).diagnosis_summary


def daily_ward_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return CuratedBuild(spark, data_dir).daily_context


def admission_ward_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return CuratedBuild(spark, data_dir).admission_context


def model_source_view(spark: SparkSession, data_dir: str, dataset_version: str = DATASET_VERSION,
                      build_id: str = BUILD_ID) -> DataFrame:
    return CuratedBuild(spark, data_dir, dataset_version, build_id).model_source


def admission_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write kept rows and excluded rows, with their reasons, to folders of their own."""
    return stored(CuratedBuild(spark, data_dir).assessed, "eligibility", apart_by="eligible").select(
        "admission_id", "patient_id", "eligible", "first_reason", "reasons")


def exclusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.exclusion_summary(CuratedBuild(spark, data_dir).assessed)


def split_grouped_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    return CuratedBuild(spark, data_dir).grouped_split.select(
        "admission_id", "patient_id", "admission_datetime", "split")


def split_row_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = CuratedBuild(spark, data_dir).eligible.select("admission_id", "admission_datetime")
    return splits.split_row_temporal(rows).select("admission_id", "admission_datetime", "position", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_summary(CuratedBuild(spark, data_dir).grouped_split)


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_overlap(CuratedBuild(spark, data_dir).grouped_split,
                                {"patient": "patient_id", "admission": "admission_id"})


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    adm = read_source(spark, data_dir, "admissions")
    return adm.select("admission_id", *[c.alias(n) for n, c in temporal_columns("admission_datetime").items()])


def ward_long_stay_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward and month: admissions, labelled share that stayed long, and the
    mean occupancy and staffing of the distinct ward-days with context."""
    b = CuratedBuild(spark, data_dir)
    month = F.date_format("admission_datetime", "yyyy-MM")
    adm = b.trusted.select("admission_id", "ward_id", month.alias("month"))
    labels = b.first_outcomes.select("admission_id", "governed_long_stay")
    counts = (adm.join(labels, "admission_id", "left").groupBy("ward_id", "month")
              .agg(F.count(F.lit(1)).alias("admissions"),
                   F.count("governed_long_stay").alias("labelled"),
                   F.avg(F.col("governed_long_stay").cast("double")).alias("long_stay_rate")))
    days = (b.admission_context.where(F.col("context_available"))
            .select("ward_id", "context_date", "occupancy_rate", "staff_to_bed_ratio").distinct()
            .groupBy("ward_id", F.date_format("context_date", "yyyy-MM").alias("month"))
            .agg(F.avg("occupancy_rate").alias("mean_occupancy"),
                 F.avg("staff_to_bed_ratio").alias("mean_staffing")))
    return counts.join(days, ["ward_id", "month"], "left").select(
        "ward_id", "month", "admissions", "labelled", "long_stay_rate", "mean_occupancy", "mean_staffing")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(CuratedBuild(spark, data_dir).tables())


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_keys(CuratedBuild(spark, data_dir).tables())


def linkage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.linkage_quality(CuratedBuild(spark, data_dir).tables())


def temporal_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.temporal_order_violations(read_source(spark, data_dir, "admissions"),
                                             read_source(spark, data_dir, "outcomes"))


def primary_diagnosis_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.primary_diagnosis_check(read_source(spark, data_dir, "admissions"),
                                           read_source(spark, data_dir, "diagnoses"))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    first_adm = first_per_key(read_source(spark, data_dir, "admissions", True), ["admission_id"])
    return quality.rule_violations(CuratedBuild(spark, data_dir).tables(), first_adm)


def reconcile_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    found = rule_violations(spark, data_dir)
    return quality.reconcile_issues(found, read_source(spark, data_dir, "quality_issues"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    b = CuratedBuild(spark, data_dir)
    return quality.table_profile({**b.tables(), "quality_issues": b.issues})


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_fingerprint(read_source(spark, data_dir, "admissions"))


def compare_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible admission keys of the build against a rebuild whose ledger
    keeps only intentional issues; one row per key found on one side only."""
    left_b = CuratedBuild(spark, data_dir)
    right_b = CuratedBuild(spark, data_dir, issues=left_b.issues.where(F.col("intentional") == F.lit(True)))

    def keys(b: CuratedBuild) -> DataFrame:
        return b.model_source.where(F.col("source_eligibility") == "eligible").select("admission_id")

    both = keys(left_b).withColumn("side", F.lit("left_only")).unionByName(
        keys(right_b).withColumn("side", F.lit("right_only")))
    return both.groupBy("admission_id").agg(F.min("side").alias("side"), F.max("side").alias("_other")).where(
        F.col("side") == F.col("_other")).drop("_other")


def inject_defects(spark: SparkSession, data_dir: str, seed: int = 42,
                   rates: dict[str, float] | None = None) -> DataFrame:
    """Ledger of defects injected into the clean patients (valid decile, first
    copy per id); the corrupted table is written to a fresh run folder."""
    pats = first_per_key(read_source(spark, data_dir, "patients", True), ["patient_id"])
    clean = pats.where(F.col("deprivation_decile").between(1, 10)).drop("_source_file", "_source_row")
    corrupted, ledger = quality.inject_defects(clean, seed, rates)
    corrupted.write.mode("errorifexists").parquet(new_run_dir(spark, "corrupted_patients"))
    return ledger
