"""Quality ledger, staging and curated joins of the hospital source tables.

The build follows one chain: the declared issue ledger decides which records
are quarantined, staged tables carry each row's quality status, and the
curated views join trusted admissions to patients, diagnoses, ward-day
context and governed outcomes to give one modelling row per admission.

Membership tests against the ledger are joins to *distinct* ledger keys, so
a record listed many times is never duplicated.  Keep-first deduplication is
an aggregation (see ``first_per_key``), which stays balanced when one key
holds a large share of the rows; the remaining large joins are equi-joins
that adaptive execution may turn into broadcast or skew-split joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import context_key, safe_ratio
from wardflow.sources.tables import first_per_key

# Treatment policy per declared issue type; other types have no treatment.
TREATMENTS = {
    "missing_deprivation_decile": "keep_and_flag",
    "missing_mobility_status": "keep_and_flag",
    "duplicate_patient": "quarantine_all_copies",
    "duplicate_admission": "quarantine_all_copies",
    "orphan_diagnosis": "quarantine",
    "inconsistent_long_stay_flag": "recompute_governed_label",
    "occupied_beds_over_capacity": "accept_operational_exception",
    "vacancy_rate_out_of_range": "null_metric_keep_row",
}
# Issue types whose records are sent to quarantine.
QUARANTINE_TYPES = ("duplicate_patient", "duplicate_admission", "orphan_diagnosis",
                    "vacancy_rate_out_of_range")

LONG_STAY_DAYS = 7


def _map_values(c: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, v) if expr is None else expr.when(c == k, v)
    return expr


def issue_ledger(issues: DataFrame) -> DataFrame:
    """Ledger rows with the treatment of their issue type and a quarantine flag."""
    return issues.select(
        "issue_id", "dataset", "issue_type", "record_identifier",
        F.col("column").alias("column_name"), "expected_rule", "injected_value_summary",
        "seed", "intentional",
        _map_values(F.col("issue_type"), TREATMENTS).alias("treatment"),
        F.coalesce(F.col("issue_type").isin(*QUARANTINE_TYPES), F.lit(False)).alias("quarantined"),
    )


def quarantine_records(issues: DataFrame) -> DataFrame:
    """Distinct (dataset, record, issue type) sent to quarantine, with ledger row counts."""
    return (issues.where(F.col("issue_type").isin(*QUARANTINE_TYPES)
                         & F.col("record_identifier").isNotNull())
            .groupBy("dataset", "record_identifier", "issue_type")
            .agg(F.count(F.lit(1)).alias("ledger_rows")))


def ledger_keys(issues: DataFrame, dataset: str | None = None, issue_type: str | None = None) -> DataFrame:
    """Distinct non-NULL record identifiers of ledger rows, optionally by dataset and type."""
    cond = F.col("record_identifier").isNotNull()
    if dataset is not None:
        cond = cond & (F.col("dataset") == dataset)
    if issue_type is not None:
        cond = cond & (F.col("issue_type") == issue_type)
    return issues.where(cond).select(F.col("record_identifier").alias("_ledger_key")).distinct()


def flag_listed(df: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name``: the row's key is among ``keys`` (never duplicates rows)."""
    marked = keys.withColumn("_listed", F.lit(True))
    out = df.withColumn("_key", key).join(marked, F.col("_key") == F.col("_ledger_key"), "left")
    return out.withColumn(name, F.coalesce(F.col("_listed"), F.lit(False))).drop(
        "_key", "_ledger_key", "_listed")


def remove_listed(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Drop every row whose key is listed, and rows with a NULL key."""
    return df.where(F.col(key).isNotNull()).join(
        keys, F.col(key) == F.col("_ledger_key"), "left_anti")


def stage_admissions(admissions: DataFrame, issues: DataFrame) -> DataFrame:
    staged = flag_listed(admissions, F.col("admission_id"), ledger_keys(issues, "admissions"), "_flag")
    return staged.select(
        "admission_id", "patient_id", "admission_datetime",
        F.to_date("admission_datetime").alias("admission_date"),
        "admission_type", "source_of_admission", "ward_id", "initial_news2_score", "mobility_status",
        F.when(F.col("_flag"), "intentional_quality_fixture").otherwise("trusted").alias("quality_status"),
    )


def governed_label(length: Column, cutoff_days: int = LONG_STAY_DAYS) -> Column:
    """Long stay recomputed from the stay length; NULL when the length is NULL."""
    return F.when(length.isNotNull(), length >= cutoff_days)


def governed_outcomes(outcomes: DataFrame, issues: DataFrame, cutoff_days: int = LONG_STAY_DAYS) -> DataFrame:
    out = flag_listed(outcomes, F.col("admission_id"), ledger_keys(issues, "outcomes"), "_flag")
    gov = governed_label(F.col("length_of_stay_days"), cutoff_days)
    return out.select(
        "admission_id", "discharge_datetime", "length_of_stay_days", "long_stay_flag",
        "readmission_30d", "discharge_destination",
        gov.alias("governed_long_stay"),
        F.when(F.col("long_stay_flag").isNotNull() & gov.isNotNull(),
               F.col("long_stay_flag") != gov).alias("flag_mismatch"),
        *[c for c in out.columns if c.startswith("_source")],
        F.when(F.col("_flag"), "governed_recalculation_applied").otherwise("trusted").alias("quality_status"),
    )


def first_governed_outcomes(outcomes: DataFrame, cutoff_days: int = LONG_STAY_DAYS) -> DataFrame:
    """First outcome row per admission in source order, with its governed label."""
    first = first_per_key(outcomes, ["admission_id"])
    return first.withColumn("governed_long_stay",
                            governed_label(F.col("length_of_stay_days"), cutoff_days))


PATIENT_COLUMNS = ("age", "sex", "postcode_region", "deprivation_decile", "comorbidity_count",
                   "previous_admissions_12m")
ADMISSION_COLUMNS = ("admission_id", "patient_id", "admission_datetime", "admission_type",
                     "source_of_admission", "ward_id", "initial_news2_score", "mobility_status")


def trusted_patient_admissions(patients: DataFrame, admissions: DataFrame, issues: DataFrame) -> DataFrame:
    """Trusted admissions joined to trusted patients.

    Every copy of a quarantined key is removed; of the other repeats the first
    copy in source order is kept.  Inputs must carry source positions.
    """
    pats = remove_listed(patients, "patient_id", ledger_keys(issues, issue_type="duplicate_patient"))
    adms = remove_listed(admissions, "admission_id", ledger_keys(issues, issue_type="duplicate_admission"))
    pats = first_per_key(pats, ["patient_id"]).select("patient_id", *PATIENT_COLUMNS)
    adms = first_per_key(adms, ["admission_id"]).select(*ADMISSION_COLUMNS)
    return adms.join(pats, "patient_id", "inner").select(*ADMISSION_COLUMNS, *PATIENT_COLUMNS)


def summary_input(diagnoses: DataFrame, issues: DataFrame) -> DataFrame:
    """Diagnoses that feed the per-admission summary: ledger orphans removed."""
    return diagnoses.join(ledger_keys(issues, issue_type="orphan_diagnosis"),
                          F.col("diagnosis_id") == F.col("_ledger_key"), "left_anti")


def diagnosis_summary(diagnoses: DataFrame, issues: DataFrame) -> DataFrame:
    """Per admission: primary group and complexity, counts and any-untrusted flag."""
    kept = flag_listed(summary_input(diagnoses, issues), F.col("diagnosis_id"), ledger_keys(issues, "diagnoses"), "_untrusted")
    primary = F.col("primary_diagnosis_flag") == F.lit(True)
    return (kept.where(F.col("admission_id").isNotNull())
            .groupBy("admission_id")
            .agg(F.max(F.when(primary, F.col("diagnosis_group"))).alias("primary_diagnosis_group"),
                 F.max(F.when(primary, F.col("diagnosis_complexity"))).alias("primary_diagnosis_complexity"),
                 F.count(F.lit(1)).alias("diagnosis_count"),
                 F.count_if(~F.coalesce(F.col("primary_diagnosis_flag"), F.lit(False))).alias(
                     "secondary_diagnosis_count"),
                 F.bool_or("_untrusted").alias("any_untrusted")))


def daily_ward_context(capacity: DataFrame, workforce: DataFrame, issues: DataFrame) -> DataFrame:
    """Ward capacity joined to workforce per ward and day, with ratios and masking."""
    cap = capacity.select("ward_id", "record_date", "staffed_beds", "occupied_beds", "closed_beds",
                          "isolation_capacity")
    wf = workforce.select("workforce_record_id", "ward_id", "record_date", "registered_nurses",
                          "support_workers", "medical_staff", "agency_hours", "vacancy_rate")
    ctx = cap.join(wf, ["ward_id", "record_date"], "inner")
    ctx = flag_listed(ctx, F.col("workforce_record_id"),
                      ledger_keys(issues, issue_type="vacancy_rate_out_of_range"), "_masked")
    ctx = ctx.withColumn("context_key", context_key("ward_id", "record_date"))
    ctx = flag_listed(ctx, F.col("context_key"), ledger_keys(issues, "ward_capacity"), "_exception")
    staff = F.col("registered_nurses") + F.col("support_workers") + F.col("medical_staff")
    return ctx.select(
        "ward_id", "record_date", "context_key", "workforce_record_id", "staffed_beds",
        "occupied_beds", "closed_beds", "isolation_capacity", "registered_nurses",
        "support_workers", "medical_staff", "agency_hours",
        F.when(~F.col("_masked"), F.col("vacancy_rate")).alias("vacancy_rate"),
        safe_ratio(F.col("occupied_beds"), F.col("staffed_beds")).alias("occupancy_rate"),
        safe_ratio(staff, F.col("staffed_beds")).alias("staff_to_bed_ratio"),
        F.when(F.col("_exception"), "accepted_operational_exception").otherwise("trusted").alias(
            "capacity_status"),
    )


def ward_day_context(context: DataFrame) -> DataFrame:
    """One context row per (ward, day): the one with the smallest workforce record."""
    return (context.where(F.col("ward_id").isNotNull() & F.col("record_date").isNotNull())
            .groupBy("ward_id", "record_date")
            .agg(F.min_by(F.struct("occupancy_rate", "staff_to_bed_ratio", "vacancy_rate"),
                          F.col("workforce_record_id")).alias("_m"))
            .select(F.col("ward_id").alias("_ward"), F.col("record_date").alias("_day"),
                    F.lit(True).alias("_found"), "_m"))


def _attach_context(admissions: DataFrame, ward_days: DataFrame) -> DataFrame:
    return admissions.join(ward_days, (F.col("ward_id") == F.col("_ward"))
                           & (F.to_date("admission_datetime") == F.col("_day")), "left")


def admission_ward_context(trusted: DataFrame, context: DataFrame) -> DataFrame:
    """Same-day ward context per admission; the smallest workforce record wins."""
    joined = _attach_context(trusted, ward_day_context(context))
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.select(
        "admission_id", "ward_id", F.to_date("admission_datetime").alias("context_date"),
        F.when(found, "exact_date").otherwise("unmatched").alias("match_type"),
        found.alias("context_available"),
        F.col("_m.occupancy_rate").alias("occupancy_rate"),
        F.col("_m.staff_to_bed_ratio").alias("staff_to_bed_ratio"),
        F.col("_m.vacancy_rate").alias("vacancy_rate"),
    )


MODEL_SOURCE_COLUMNS = (
    "admission_id", "patient_id", "admission_datetime", "age", "sex", "postcode_region",
    "deprivation_decile", "comorbidity_count", "previous_admissions_12m", "admission_type",
    "source_of_admission", "mobility_status", "initial_news2_score", "ward_id",
    "primary_diagnosis_group", "primary_diagnosis_complexity", "diagnosis_count",
    "secondary_diagnosis_count", "occupancy_rate", "staff_to_bed_ratio", "context_available",
    "length_of_stay_days", "long_stay_flag", "target", "admission_hour", "source_eligibility",
    "dataset_version", "build_id",
)


def model_source(trusted: DataFrame, summary: DataFrame, context: DataFrame,
                 first_outcomes: DataFrame, dataset_version: str, build_id: str) -> DataFrame:
    """Governed one-row-per-admission modelling source.

    ``context`` is the daily ward context; it is reduced to one row per ward
    and day and joined straight onto the trusted admissions, so the trusted
    chain is planned once.
    """
    s = summary.select("admission_id", "primary_diagnosis_group", "primary_diagnosis_complexity",
                       "diagnosis_count", "secondary_diagnosis_count", F.lit(True).alias("_has_summary"))
    o = first_outcomes.select("admission_id", "length_of_stay_days", "long_stay_flag",
                              F.col("governed_long_stay").alias("target"), F.lit(True).alias("_has_outcome"))
    df = _attach_context(trusted, ward_day_context(context)).withColumns({
        "occupancy_rate": F.col("_m.occupancy_rate"),
        "staff_to_bed_ratio": F.col("_m.staff_to_bed_ratio"),
        "context_available": F.coalesce(F.col("_found"), F.lit(False)),
    })
    df = df.join(s, "admission_id", "left").join(o, "admission_id", "left")
    eligibility = (F.when(F.col("_has_summary").isNull(), "no_diagnosis_summary")
                   .when(F.col("_has_outcome").isNull(), "no_outcome")
                   .when(~F.col("context_available"), "no_ward_context")
                   .otherwise("eligible"))
    df = df.withColumns({
        "admission_hour": F.hour("admission_datetime"),
        "source_eligibility": eligibility,
        "dataset_version": F.lit(dataset_version),
        "build_id": F.lit(build_id),
    })
    return df.select(*MODEL_SOURCE_COLUMNS)


def apply_eligibility(source: DataFrame, require_context: bool = True) -> DataFrame:
    """Every row with ``eligible``, its first exclusion reason and the ';'-joined list.

    Duplicate ids are found with an aggregation joined back (all copies are
    excluded), not with a window, so a hot id never lands in one task.
    """
    dups = (source.groupBy("admission_id").count().where(F.col("count") > 1)
            .select(F.col("admission_id").alias("_dup_id"), F.lit(True).alias("_dup")))
    df = source.join(dups, F.col("admission_id").eqNullSafe(F.col("_dup_id")), "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("source_eligibility") != "eligible", F.col("source_eligibility")),
        F.when(F.col("target").isNull(), F.lit("missing_target")),
        F.when(F.lit(require_context) & ~F.coalesce(F.col("context_available"), F.lit(False)),
               F.lit("missing_context")),
        F.when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate_admission_id")),
    ))
    return df.withColumn("_reasons", reasons).select(
        *source.columns,
        (F.size("_reasons") == 0).alias("eligible"),
        F.get(F.col("_reasons"), 0).alias("first_reason"),
        F.array_join("_reasons", ";").alias("reasons"),
    )


def exclusion_summary(assessed: DataFrame) -> DataFrame:
    """Totals row (reason NULL) plus one row per first reason of excluded rows."""
    dup = F.array_contains(F.split(F.col("reasons"), ";"), "duplicate_admission_id")
    totals = assessed.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("eligible").alias("eligible_rows"),
        F.count_if(~F.col("eligible")).alias("excluded_rows"), F.count_if(dup).alias("duplicate_rows"),
    ).select(F.lit(None).cast("string").alias("reason"), "*")
    by_reason = (assessed.where(~F.col("eligible")).groupBy(F.col("first_reason").alias("reason"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.lit(0).cast("long").alias("eligible_rows"),
                      F.count(F.lit(1)).alias("excluded_rows"), F.count_if(dup).alias("duplicate_rows")))
    return totals.unionByName(by_reason)
