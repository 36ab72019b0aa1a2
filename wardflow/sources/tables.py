"""Declared schemas and readers for the hospital source tables.

Every source table is one Parquet dataset named after the table inside a data
directory.  Readers apply the declared schema so that column types never
depend on inference, and can attach the row's source position
(`_source_file`, `_source_row`) taken from Parquet's hidden `_metadata`
column.  Source position is what "first copy" and "source order" mean
throughout the library: file name first, then the 0-based row index inside
that file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.sources.csv_tables import read_csv_table
from wardflow.sources.sinks import path_exists, stored

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
NTZ, TS, DATE = T.TimestampNTZType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("patient_id", S), ("age", I), ("sex", S), ("postcode_region", S),
        ("deprivation_decile", I), ("comorbidity_count", I), ("previous_admissions_12m", I)),
    "admissions": _schema(
        ("admission_id", S), ("patient_id", S), ("admission_datetime", NTZ),
        ("admission_type", S), ("source_of_admission", S), ("ward_id", S),
        ("initial_news2_score", I), ("mobility_status", S)),
    "diagnoses": _schema(
        ("diagnosis_id", S), ("admission_id", S), ("diagnosis_group", S),
        ("diagnosis_complexity", S), ("primary_diagnosis_flag", B)),
    "outcomes": _schema(
        ("admission_id", S), ("discharge_datetime", NTZ), ("length_of_stay_days", I),
        ("long_stay_flag", B), ("readmission_30d", B), ("discharge_destination", S)),
    "ward_capacity": _schema(
        ("ward_id", S), ("record_date", DATE), ("staffed_beds", I), ("occupied_beds", I),
        ("closed_beds", I), ("isolation_capacity", I)),
    "workforce": _schema(
        ("workforce_record_id", S), ("ward_id", S), ("record_date", DATE),
        ("registered_nurses", I), ("support_workers", I), ("medical_staff", I),
        ("agency_hours", D), ("vacancy_rate", D)),
    "quality_issues": _schema(
        ("issue_id", S), ("dataset", S), ("issue_type", S), ("record_identifier", S),
        ("column", S), ("expected_rule", S), ("injected_value_summary", S), ("seed", I),
        ("intentional", B)),
    "window_scores": _schema(
        ("admission_id", S), ("scored_at", TS), ("model_version", S), ("probability", D)),
    "prediction_events": _schema(
        ("request_id", S), ("timestamp", TS), ("model_name", S), ("registry_version", L),
        ("candidate_identifier", S), ("model_family", S), ("probability", D),
        ("prediction", B), ("risk_band", S), ("latency_ms", D), ("review_mode", B),
        ("input_schema_fingerprint", S), ("success", B), ("error_code", S)),
}

# Scoring uploads keep every field as raw text; the 26 scoring inputs follow
# the three bookkeeping columns in this order.
SCORING_INPUTS: tuple[str, ...] = (
    "age", "sex", "postcode_region", "deprivation_decile", "comorbidity_count",
    "previous_admissions_12m", "admission_datetime", "admission_type", "source_of_admission",
    "mobility_status", "initial_news2_score", "primary_diagnosis_group",
    "primary_diagnosis_complexity", "diagnosis_count", "secondary_diagnosis_count",
    "staffed_beds", "occupied_beds", "closed_beds", "isolation_capacity", "registered_nurses",
    "support_workers", "medical_staff", "agency_hours", "vacancy_rate", "occupancy_rate",
    "staff_to_bed_ratio",
)
SOURCE_SCHEMAS["scoring_requests"] = _schema(
    ("cohort_id", S), ("line_number", I), ("request_id", S), *[(c, S) for c in SCORING_INPUTS])

# Declared primary keys of the six clinical source tables.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "patients": ("patient_id",),
    "admissions": ("admission_id",),
    "diagnoses": ("diagnosis_id",),
    "outcomes": ("admission_id",),
    "ward_capacity": ("ward_id", "record_date"),
    "workforce": ("workforce_record_id",),
}

CLINICAL_TABLES = ("patients", "admissions", "diagnoses", "outcomes", "ward_capacity", "workforce")

POSITION_COLUMNS = ("_source_file", "_source_row")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str, with_position: bool = False) -> DataFrame:
    """Read a source table with its declared schema.

    With ``with_position`` the frame also carries ``_source_file`` (base file
    name) and ``_source_row`` (0-based row index in that file), which define
    source order.  A table delivered only as ``<name>.csv`` is read from there.
    """
    csv = f"{data_dir.rstrip('/')}/{name}.csv"
    if not path_exists(spark, table_path(data_dir, name)) and path_exists(spark, csv):
        return read_csv_table(spark, csv, SOURCE_SCHEMAS[name], with_position)
    df = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    if with_position:
        df = df.select(
            "*",
            F.col("_metadata.file_name").alias("_source_file"),
            F.col("_metadata.row_index").alias("_source_row"),
        )
    return df


def source_position() -> Column:
    """Sortable struct of a row's source position (file name, row index)."""
    return F.struct(F.col("_source_file"), F.col("_source_row"))


def first_per_key(df: DataFrame, keys: list[str] | tuple[str, ...], drop_null_keys: bool = True) -> DataFrame:
    """Keep the first row per key in source order.

    Done as one aggregation (`min_by` over the source position) instead of a
    window so that partial aggregation absorbs a hot key: a key holding a
    third of all rows costs no more than any other key after the map side.
    Position columns are kept.
    """
    keys = list(keys)
    if drop_null_keys:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        df = df.where(cond)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    first = df.groupBy(*keys).agg(F.min_by(row, source_position()).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


def require_columns(df: DataFrame, required: list[str] | tuple[str, ...], what: str) -> None:
    """Fail when a declared column is missing from a frame's schema."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing declared columns: {', '.join(missing)}")


def load_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load all clinical tables of a delivery, Parquet or CSV, and write them to a fresh run folder."""
    return {name: stored(read_source(spark, data_dir, name), f"loaded/{name}") for name in CLINICAL_TABLES}
