"""Audit of a build: where every source admission record went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.ordering import global_position
from wardflow.plans.curated import CuratedBuild
from wardflow.sources.sinks import new_run_dir, stored, write_evidence


def admission_fates(build: CuratedBuild) -> DataFrame:
    """One row per source admission record: its copy number in source order and the first fate that applies.

    Fates are admission_quarantined, repeated, patient_quarantined, unknown_patient, a
    reason for exclusion from modelling, or the split that holds the admission.
    """
    def listed(issue_type: str, key: str) -> DataFrame:
        found = build.issues.where(F.col("issue_type") == issue_type).select(F.col("record_identifier").alias(key))
        return found.distinct().withColumn(issue_type, F.lit(True))

    # Records are numbered by a text that is never NULL, so those without an id are numbered too.
    rows = build.source("admissions", True).select(
        "admission_id", "patient_id", "_source_file", "_source_row",
        F.coalesce(F.concat(F.lit("="), "admission_id"), F.lit("")).alias("_id"))
    rows = global_position(rows, ["_source_file", "_source_row"], ["_id"], name="_earlier")
    known = build.source("patients").select("patient_id").distinct().withColumn("known", F.lit(True))
    modelled = build.assessed.select("admission_id", "first_reason").join(
        build.grouped_split.select("admission_id", "split"), "admission_id", "left")
    joined = (rows.join(listed("duplicate_admission", "admission_id"), "admission_id", "left")
              .join(listed("duplicate_patient", "patient_id"), "patient_id", "left")
              .join(known, "patient_id", "left").join(modelled, "admission_id", "left"))
    fate = (F.when(F.col("duplicate_admission"), "admission_quarantined").when(F.col("_earlier") > 0, "repeated")
            .when(F.col("duplicate_patient"), "patient_quarantined").when(F.col("known").isNull(), "unknown_patient")
            .otherwise(F.coalesce("first_reason", "split")))
    return joined.select("admission_id", (F.col("_earlier") + 1).cast("int").alias("copy"), fate.alias("fate"))


def trace_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fate of every source admission record; the number of records per fate is written beside it."""
    fates = stored(admission_fates(CuratedBuild(spark, data_dir)), "audit/admissions")
    write_evidence({"fates": fates.groupBy("fate").count()}, new_run_dir(spark, "audit"))
    return fates
