"""Column helpers shared by the jobs.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity levels in rising order; "invalid_window" ranks with critical.
SEVERITY_RANK = {"pass": 0, "insufficient_evidence": 1, "warning": 2, "critical": 3}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN is not NULL in Spark and compares greater than any number; fold it into NULL."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL and NaN stay NULL (`least`/`greatest` would skip NULLs)."""
    c = nan_to_null(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def logit(p: str | Column, eps: float = 1e-6) -> Column:
    q = clip(p, eps, 1.0 - eps)
    return F.log(q / (F.lit(1.0) - q))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or either side is NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def context_key(ward: str | Column, day: str | Column) -> Column:
    """Ward id, a vertical bar and the ISO date; NULL when either part is NULL."""
    return F.concat(col_of(ward), F.lit("|"), F.date_format(col_of(day), "yyyy-MM-dd"))


def admission_season(month: Column) -> Column:
    """Three months a season, winter from December."""
    return F.get(F.array(*map(F.lit, ("winter", "spring", "summer", "autumn"))), F.floor(month % 12 / 3).cast("int"))


def temporal_columns(ts: str | Column) -> dict[str, Column]:
    """Calendar features of a zone-less timestamp: hour, English day name,
    weekend flag, month and season. NULL in, NULL out."""
    ts = col_of(ts)
    month = F.month(ts)
    return {
        "admission_hour": F.hour(ts),
        "admission_day_of_week": F.date_format(ts, "EEEE"),
        "weekend_admission": F.weekday(ts) >= 5,
        "admission_month": month,
        "admission_season": admission_season(month),
    }


def risk_band(p: str | Column, medium: float = 0.4, high: float = 0.75) -> Column:
    """low [0, medium), medium [medium, high), high [high, 1]; NULL outside [0, 1]."""
    p = nan_to_null(p)
    return (F.when((p >= 0) & (p < medium), "low")
            .when((p >= medium) & (p < high), "medium")
            .when((p >= high) & (p <= 1), "high"))


def grade(value: str | Column, warning: float, critical: float) -> Column:
    """Inclusive thresholds: critical at >= critical, warning at >= warning, else pass.
    A NULL value grades as pass."""
    v = col_of(value)
    return F.when(v >= critical, "critical").when(v >= warning, "warning").otherwise("pass")


def severity_rank(status: str | Column) -> Column:
    s = col_of(status)
    expr = F.when(s == "invalid_window", 3)
    for name, rank in SEVERITY_RANK.items():
        expr = expr.when(s == name, rank)
    return expr.otherwise(0)


def worst_status(*statuses: Column) -> Column:
    """Worst of several statuses by severity rank; ties keep the first listed."""
    names = {v: k for k, v in SEVERITY_RANK.items()}
    rank = F.greatest(*[F.coalesce(severity_rank(s), F.lit(0)) for s in statuses]) if len(statuses) > 1 \
        else F.coalesce(severity_rank(statuses[0]), F.lit(0))
    expr = None
    for r, name in names.items():
        expr = F.when(rank == r, name) if expr is None else expr.when(rank == r, name)
    return expr


def stable_id(prefix: str, *parts: Column) -> Column:
    """Prefix plus the first 16 hex digits of SHA-256 over the '|'-joined parts."""
    return F.concat(F.lit(prefix), F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 16))


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp, without any zone
    conversion; monotone, so it can serve as a numeric sort key."""
    ts = col_of(ts)
    return (F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
            + F.hour(ts).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts).cast("long") * F.lit(60_000_000)
            + (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long"))


def utc_wall_clock(ts: str | Column) -> Column:
    """Wall-clock time in UTC of an instant, as a zone-less timestamp,
    whatever the session time zone is."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col_of(ts).cast("timestamp_ntz"))


def level_name(feature: str, level: str) -> str:
    """Output column name of a one-hot level: lower-cased, each character
    outside a-z and 0-9 replaced by '_', prefixed with the feature."""
    return f"{feature}__{re.sub(r'[^a-z0-9]', '_', level.lower())}"
