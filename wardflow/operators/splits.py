"""Leakage-safe train / validation / test splits and their summaries.

Splits depend on a global order (patients by first admission, or rows by
time).  The running row counts come from ``running_totals``, which never
moves a whole table into one task; only small scalars (row and patient
totals) reach the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import ntz_micros
from wardflow.operators.ordering import global_position, running_totals
from wardflow.sources.sinks import stored

TRAIN_FRACTION = 0.6
VALIDATION_FRACTION = 0.2


def split_grouped_temporal(rows: DataFrame, group_col: str = "patient_id", time_col: str = "admission_datetime",
                           train: float = TRAIN_FRACTION, validation: float = VALIDATION_FRACTION,
                           **kw) -> DataFrame:
    """Assign whole groups to splits in order of their first event.

    With c the rows of all earlier groups and N all rows: train when
    c < train*N, validation when c < (train+validation)*N, else test.  If a
    split ends empty, the last two groups become validation and test.  Fewer
    than three groups is an error.  Returns ``rows`` plus a ``split`` column.
    """
    rows = stored(rows, "split-rows")  # computed once, read for the groups and for the result
    groups = stored(rows.groupBy(group_col).agg(F.min(time_col).alias("_first"), F.count(F.lit(1)).alias("_rows"))
                    .withColumn("_first_us", ntz_micros("_first")), "split-groups")
    totals = groups.agg(F.sum("_rows").alias("n"), F.count(F.lit(1)).alias("g")).first()
    n, n_groups = int(totals["n"] or 0), int(totals["g"] or 0)
    if n_groups < 3:
        raise ValueError("at least three groups are needed for three non-empty splits")
    ranked = running_totals(groups, ["_first_us", group_col],
                            {"_rows": F.col("_rows"), "_grp": F.lit(1).cast("long")}, **kw)
    # Exact rational cut points: c < f*N  <=>  c * den(f) < N * num(f).
    lo, hi = Fraction(str(train)), Fraction(str(train)) + Fraction(str(validation))
    c = F.col("_rows_before")
    split = (F.when(c * lo.denominator < F.lit(n * lo.numerator), "train")
             .when(c * hi.denominator < F.lit(n * hi.numerator), "validation").otherwise("test"))
    ranked = stored(ranked.withColumn("split", split), "split-groups")
    present = {r["split"] for r in ranked.select("split").distinct().collect()}
    if len(present) < 3:
        last = F.col("_grp_before")
        ranked = ranked.withColumn(
            "split", F.when(last == n_groups - 2, "validation").when(last == n_groups - 1, "test")
            .otherwise(F.col("split")))
    assigned = ranked.select(F.col(group_col).alias("_g"), "split")
    return rows.join(assigned, F.col(group_col) == F.col("_g"), "inner").drop("_g")


def split_row_temporal(rows: DataFrame, time_col: str = "admission_datetime", id_col: str = "admission_id",
                       train: float = TRAIN_FRACTION, validation: float = VALIDATION_FRACTION,
                       **kw) -> DataFrame:
    """Strictly time-ordered split by row count; adds ``position`` and ``split``."""
    rows = stored(rows, "split-rows")
    n = rows.count()
    if n < 3:
        raise ValueError("at least three rows are needed for three non-empty splits")
    t = max(1, math.floor(Fraction(str(train)) * n))
    v = min(max(t + 1, math.floor((Fraction(str(train)) + Fraction(str(validation))) * n)), n - 1)
    ranked = global_position(rows.withColumn("_t_us", ntz_micros(time_col)), ["_t_us", id_col], **kw)
    pos = F.col("position")
    return ranked.drop("_t_us").withColumn(
        "split", F.when(pos < t, "train").when(pos < v, "validation").otherwise("test"))


def split_summary(assigned: DataFrame, group_col: str = "patient_id", time_col: str = "admission_datetime",
                  target_col: str = "target") -> DataFrame:
    return (assigned.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(group_col).alias("patients"),
        F.count_if(F.col(target_col) == F.lit(True)).alias("positives"),
        F.min(time_col).alias("first_admission"),
        F.max(time_col).alias("last_admission"))
        .withColumn("positive_rate", F.round(F.col("positives") / F.col("rows"), 6))
        .select("split", "rows", "patients", "positives", "positive_rate", "first_admission",
                "last_admission"))


def split_overlap(assigned: DataFrame, ids: dict[str, str]) -> DataFrame:
    """Per entity, how many distinct ids fall in two or more splits."""
    parts = []
    for entity, col in ids.items():
        per_id = assigned.where(F.col(col).isNotNull()).groupBy(col).agg(
            F.count_distinct("split").alias("_splits"))
        parts.append(per_id.agg(F.count_if(F.col("_splits") > 1).alias("overlapping"))
                     .select(F.lit(entity).alias("entity"), "overlapping"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
