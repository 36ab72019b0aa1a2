"""Data-quality checks over the source tables.

Each check is one or two aggregations or anti-joins over whole tables: key
duplicates, orphan foreign keys, linkage rates, temporal order, primary
diagnosis counts, domain rules, profiles and content fingerprints, plus the
reconciliation of found violations against the declared issue ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import context_key, ntz_micros
from wardflow.operators.ordering import global_position

# (name, child table, child key, parent table, parent key) of each declared relationship.
RELATIONSHIPS = (
    ("admissions.patient_id -> patients.patient_id", "admissions", "patient_id", "patients", "patient_id"),
    ("diagnoses.admission_id -> admissions.admission_id", "diagnoses", "admission_id", "admissions", "admission_id"),
    ("outcomes.admission_id -> admissions.admission_id", "outcomes", "admission_id", "admissions", "admission_id"),
    ("admissions.ward_id -> ward_capacity.ward_id", "admissions", "ward_id", "ward_capacity", "ward_id"),
    ("workforce.ward_id -> ward_capacity.ward_id", "workforce", "ward_id", "ward_capacity", "ward_id"),
)

# Closed vocabularies of the source tables.
VOCABULARY = {
    "sex": ("female", "male", "not_specified"),
    "postcode_region": ("NR-NORTH", "NR-SOUTH", "NR-EAST", "NR-WEST", "NR-CENTRAL"),
    "admission_type": ("emergency", "urgent", "planned"),
    "source_of_admission": ("home", "clinic", "transfer", "care_facility"),
    "mobility_status": ("independent", "assisted", "limited", "bedbound"),
    "diagnosis_group": ("respiratory", "cardiovascular", "frailty", "infection", "surgical", "other"),
    "diagnosis_complexity": ("low", "moderate", "high"),
    "discharge_destination": ("home", "home_with_support", "community_rehab", "care_facility", "transfer"),
}


def key_text(table: str) -> Column:
    """The declared key of a source table rendered as text."""
    if table == "ward_capacity":
        return context_key("ward_id", "record_date")
    return F.col({"patients": "patient_id", "admissions": "admission_id", "diagnoses": "diagnosis_id",
                  "outcomes": "admission_id", "workforce": "workforce_record_id"}[table])


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring more than once, with how many distinct whole rows
    share them (1 means exact copies only)."""
    parts = []
    for name, df in tables.items():
        row = F.struct(*[F.col(c) for c in df.columns])
        parts.append(df.groupBy(key_text(name).alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct(row).alias("distinct_rows"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(name).alias("table_name"), "key_value", "occurrences", "distinct_rows"))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _parent_keys(parent: DataFrame, key: str) -> DataFrame:
    return parent.where(F.col(key).isNotNull()).select(F.col(key).alias("_pk")).distinct()


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent row."""
    parts = []
    for rel, child, ckey, parent, pkey in RELATIONSHIPS:
        c = tables[child]
        first_col = c.columns[0]
        orphans = c.where(F.col(ckey).isNotNull()).join(
            _parent_keys(tables[parent], pkey), F.col(ckey) == F.col("_pk"), "left_anti")
        parts.append(orphans.select(F.lit(rel).alias("relationship"), F.col(ckey).alias("child_key"),
                                    F.col(first_col).cast("string").alias("child_identifier")))
    return _union(parts)


def linkage_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relationship: child rows, rows linking to a parent and the match rate."""
    parts = []
    for rel, child, ckey, parent, pkey in RELATIONSHIPS:
        linked = tables[child].join(_parent_keys(tables[parent], pkey).withColumn("_hit", F.lit(True)),
                                    F.col(ckey) == F.col("_pk"), "left")
        parts.append(linked.agg(F.count(F.lit(1)).alias("total"),
                                F.count_if(F.col("_hit").isNotNull()).alias("matched"))
                     .select(F.lit(rel).alias("relationship"), "total", "matched",
                             (F.col("total") - F.col("matched")).alias("unmatched"),
                             F.when(F.col("total") > 0, F.round(F.col("matched") / F.col("total"), 6))
                             .otherwise(F.lit(0.0)).alias("match_rate")))
    return _union(parts)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from start to end of zone-less timestamps, truncated toward zero."""
    diff = ntz_micros(end) - ntz_micros(start)
    return F.when(diff >= 0, F.floor(diff / F.lit(60_000_000))).otherwise(
        -F.floor(-diff / F.lit(60_000_000))).cast("long")


def temporal_order_violations(admissions: DataFrame, outcomes: DataFrame) -> DataFrame:
    a = admissions.select(F.col("admission_id").alias("_aid"), "admission_datetime")
    pairs = outcomes.join(a, F.col("admission_id") == F.col("_aid"), "inner")
    return pairs.where(F.col("discharge_datetime") <= F.col("admission_datetime")).select(
        "admission_id", "admission_datetime", "discharge_datetime",
        minutes_between(F.col("admission_datetime"), F.col("discharge_datetime")).alias("gap_minutes"))


def primary_diagnosis_check(admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    ids = admissions.where(F.col("admission_id").isNotNull()).select("admission_id").distinct()
    per = diagnoses.groupBy(F.col("admission_id").alias("_aid")).agg(
        F.count_if(F.col("primary_diagnosis_flag") == F.lit(True)).alias("_primary"),
        F.count(F.lit(1)).alias("_rows"))
    out = ids.join(per, F.col("admission_id") == F.col("_aid"), "left").select(
        "admission_id", F.coalesce("_primary", F.lit(0)).cast("long").alias("primary_count"),
        F.coalesce("_rows", F.lit(0)).cast("long").alias("diagnosis_rows"))
    return out.where(F.col("primary_count") != 1)


def _outside(c: str, lo=None, hi=None) -> Column:
    """True when a value is NULL or outside [lo, hi]."""
    cond = F.col(c).isNull()
    if lo is not None:
        cond = cond | (F.col(c) < lo)
    if hi is not None:
        cond = cond | (F.col(c) > hi)
    return F.coalesce(cond, F.lit(True))


def _not_in(c: str, values: tuple[str, ...]) -> Column:
    return F.coalesce(~F.col(c).isin(*values), F.lit(True))


def domain_rules(first_admissions: DataFrame | None = None) -> dict[str, list[tuple[str, str, Column]]]:
    """Domain rules per table as (rule, column, failing condition).  Rule
    names match the declared ledger's issue types where one exists."""
    stay = F.col("length_of_stay_days")
    return {
        "patients": [
            ("age_out_of_range", "age", _outside("age", 18, 98)),
            ("missing_deprivation_decile", "deprivation_decile", F.col("deprivation_decile").isNull()),
            ("deprivation_decile_out_of_range", "deprivation_decile",
             F.coalesce((F.col("deprivation_decile") < 1) | (F.col("deprivation_decile") > 10), F.lit(False))),
            ("invalid_sex", "sex", _not_in("sex", VOCABULARY["sex"])),
        ],
        "admissions": [
            ("news2_out_of_range", "initial_news2_score", _outside("initial_news2_score", 0, 20)),
            ("missing_mobility_status", "mobility_status", F.col("mobility_status").isNull()),
            ("invalid_mobility_status", "mobility_status",
             F.col("mobility_status").isNotNull() & ~F.col("mobility_status").isin(*VOCABULARY["mobility_status"])),
            ("invalid_admission_type", "admission_type", _not_in("admission_type", VOCABULARY["admission_type"])),
        ],
        "diagnoses": [
            ("invalid_diagnosis_group", "diagnosis_group", _not_in("diagnosis_group", VOCABULARY["diagnosis_group"])),
            ("invalid_diagnosis_complexity", "diagnosis_complexity",
             _not_in("diagnosis_complexity", VOCABULARY["diagnosis_complexity"])),
        ],
        "ward_capacity": [
            ("staffed_beds_not_positive", "staffed_beds", F.coalesce(F.col("staffed_beds") <= 0, F.lit(True))),
            ("occupied_beds_over_capacity", "occupied_beds",
             F.coalesce(F.col("occupied_beds") > F.col("staffed_beds"), F.lit(True))),
            ("negative_closed_beds", "closed_beds", _outside("closed_beds", 0)),
            ("negative_isolation_capacity", "isolation_capacity", _outside("isolation_capacity", 0)),
        ],
        "workforce": [
            ("invalid_registered_nurses", "registered_nurses", _outside("registered_nurses", 0)),
            ("invalid_support_workers", "support_workers", _outside("support_workers", 0)),
            ("invalid_medical_staff", "medical_staff", _outside("medical_staff", 0)),
            ("negative_agency_hours", "agency_hours", _outside("agency_hours", 0)),
            ("vacancy_rate_out_of_range", "vacancy_rate", _outside("vacancy_rate", 0, 1)),
        ],
        "outcomes": [
            ("discharge_not_after_admission", "discharge_datetime",
             F.coalesce(F.col("discharge_datetime") <= F.col("_admitted"), F.lit(True))),
            ("length_of_stay_below_one", "length_of_stay_days", _outside("length_of_stay_days", 1)),
            ("inconsistent_long_stay_flag", "long_stay_flag",
             F.coalesce(F.col("long_stay_flag") != (stay >= 7), F.lit(True))),
        ],
    }


def rule_violations(tables: dict[str, DataFrame], first_admissions: DataFrame) -> DataFrame:
    """One row per (source row, failed rule), shaped like an issue ledger.

    Outcomes are checked against the first copy of their admission; an
    outcome with no admission fails the order rule (a NULL operand fails).
    """
    parts = []
    for table, rules in domain_rules().items():
        df = tables[table]
        if table == "outcomes":
            adm = first_admissions.select(F.col("admission_id").alias("_aid"),
                                          F.col("admission_datetime").alias("_admitted"))
            df = df.join(adm, F.col("admission_id") == F.col("_aid"), "left")
        failed = F.array_compact(F.array(*[
            F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
            for rule, col, cond in rules]))
        parts.append(df.select(key_text(table).alias("record_identifier"), F.explode(failed).alias("_f"))
                     .select(F.lit(table).alias("dataset"), F.col("_f.rule").alias("rule"),
                             "record_identifier", F.col("_f.column_name").alias("column_name")))
    return _union(parts)


def reconcile_issues(found: DataFrame, issues: DataFrame) -> DataFrame:
    """Found violations against declared issues by (dataset, type).

    A found type is excused when the ledger declares that type for that
    dataset; every declared type is listed with whether anything was found.
    """
    f = found.groupBy("dataset", F.col("rule").alias("issue_type")).agg(
        F.count(F.lit(1)).alias("found_rows"), F.count_distinct("record_identifier").alias("found_records"))
    d = issues.groupBy("dataset", "issue_type").agg(
        F.count(F.lit(1)).alias("declared_rows"), F.count_distinct("record_identifier").alias("declared_records"))
    out = f.join(d, ["dataset", "issue_type"], "full")
    return out.select(
        "dataset", "issue_type",
        F.coalesce("found_rows", F.lit(0)).cast("long").alias("found_rows"),
        F.coalesce("found_records", F.lit(0)).cast("long").alias("found_records"),
        F.coalesce("declared_rows", F.lit(0)).cast("long").alias("declared_rows"),
        F.coalesce("declared_records", F.lit(0)).cast("long").alias("declared_records"),
        F.when(F.col("found_rows").isNull(), "declared_not_found")
        .when(F.col("declared_rows").isNotNull(), "excused")
        .otherwise("unexpected").alias("verdict"))


# Column holding each profiled table's time range, if any.
PROFILE_TIME = {"admissions": "admission_datetime", "outcomes": "discharge_datetime",
                "ward_capacity": "record_date", "workforce": "record_date"}


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        t = PROFILE_TIME.get(name)
        tcol = F.col(t).cast("timestamp_ntz") if t else F.lit(None).cast("timestamp_ntz")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), F.min(tcol).alias("min_time"),
                            F.max(tcol).alias("max_time"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(len(df.columns)).alias("column_count"), "min_time", "max_time"))
    return _union(parts)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's columns as text (NULL as \\N) joined by U+001F, in schema order."""
    return F.sha2(F.concat_ws("\u001f", *[F.coalesce(F.col(c).cast("string"), F.lit("\\N"))
                                          for c in df.columns]), 256)


def table_fingerprint(df: DataFrame, *by: str) -> DataFrame:
    """Order-independent content fingerprint, of each group of ``by`` if given, in one parallel aggregation.

    Each row's SHA-256 digest is split into eight 32-bit words; the table's
    fingerprint is the SHA-256 of the row count and the eight word sums.
    Summation is commutative, so row and file order do not matter, while a
    repeated or changed row changes the sums.  Partial aggregation means no
    task or driver ever holds more than one partial sum per partition.
    """
    d = df.select(*by, row_digest(df).alias("_d"))
    words = [F.conv(F.substring("_d", 1 + 8 * i, 8), 16, 10).cast("decimal(38,0)") for i in range(8)]
    sums = d.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"),
                              *[F.sum(w).alias(f"_s{i}") for i, w in enumerate(words)])
    return sums.select(*by, "row_count", F.sha2(F.concat_ws(
        "|", F.col("row_count").cast("string"), *[F.col(f"_s{i}").cast("string") for i in range(8)]),
        256).alias("fingerprint"))


def inject_defects(clean: DataFrame, seed: int = 42, rates: dict[str, float] | None = None,
                   key: str = "patient_id") -> tuple[DataFrame, DataFrame]:
    """Corrupt a seeded share of rows per rule; returns (corrupted table, ledger).

    Rules: null_decile (decile set NULL), duplicate_row (an exact copy is
    appended) and age_out_of_range (age set to 130).  For each rule the
    max(1, round(rate*n)) rows with the smallest SHA-256 of seed|rule|key are
    chosen (none at rate 0); picking the k smallest uses distributed
    positions, so k may be any share of the table.
    """
    rates = rates or {"null_decile": 0.02, "duplicate_row": 0.02, "age_out_of_range": 0.02}
    n = clean.count()
    picks = []
    for rule, rate in rates.items():
        k = 0 if rate <= 0 else max(1, round(rate * n))
        if k == 0:
            continue
        h = clean.select(F.lit(rule).alias("rule"), F.col(key).alias(key),
                         F.sha2(F.concat_ws("|", F.lit(str(seed)), F.lit(rule), F.col(key)), 256).alias("_h"))
        picks.append(global_position(h, ["_h", key]).where(F.col("position") < k).select("rule", key))
    ledger = _union(picks)
    flags = ledger.groupBy(F.col(key).alias("_k")).agg(
        F.bool_or(F.col("rule") == "null_decile").alias("_null"),
        F.bool_or(F.col("rule") == "age_out_of_range").alias("_age"),
        F.bool_or(F.col("rule") == "duplicate_row").alias("_dup"))
    marked = clean.join(flags, F.col(key) == F.col("_k"), "left")
    corrupted = marked.withColumns({
        "deprivation_decile": F.when(F.col("_null") == F.lit(True), F.lit(None).cast("int"))
        .otherwise(F.col("deprivation_decile")),
        "age": F.when(F.col("_age") == F.lit(True), F.lit(130)).otherwise(F.col("age")),
    })
    copies = corrupted.where(F.col("_dup") == F.lit(True))
    out = corrupted.unionByName(copies).drop("_k", "_null", "_age", "_dup")
    return out, ledger
