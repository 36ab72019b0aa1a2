"""Distributed running totals, global positions and exact percentiles.

A window ordered over a whole table (or over one large group) moves every row
of that table or group into a single task.  The helpers here avoid that:

1. store the rows range-partitioned by their ordering keys, each with the
   number of its part, so that a later read finds the same parts;
2. total each (group, part) and turn the totals into offsets;
3. run the ordered window only inside each (group, part) and add the offset.

Spark sizes the parts, so they grow in number and not in size, and a hot group
is spread over many of them.  Every input takes this path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.sources.sinks import stored


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    weights: Mapping[str, Column],
    partition_cols: Sequence[str] = (),
    parts: int | None = None,
) -> DataFrame:
    """Add ``<name>_before`` for each weight: the sum of that weight over rows
    strictly earlier in ascending ``order_cols`` within ``partition_cols``.

    (partition_cols, order_cols) must identify rows uniquely and hold no NULL,
    so that "earlier" is a total order.  Descending orders are expressed by
    negating a numeric key before the call.  ``parts`` fixes the number of
    parts, which Spark chooses otherwise.
    """
    order_cols, partition_cols = list(order_cols), list(partition_cols)
    keys = partition_cols + order_cols
    # Stored first, because range partitioning reads its input once more to find the bounds.
    rows = stored(df.withColumns({f"_w_{k}": v for k, v in weights.items()}), "ordering")
    ranged = rows.repartitionByRange(parts, *keys) if parts else rows.repartitionByRange(*keys)
    ranged = stored(ranged.withColumn("_part", F.spark_partition_id()), "ordering")

    def before(column: str, *by: str) -> Column:
        earlier = Window.partitionBy(*partition_cols, *by).orderBy(*(order_cols if by else ["_part"])).rowsBetween(
            Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    totals = ranged.groupBy(*partition_cols, "_part").agg(*[F.sum(f"_w_{k}").alias(f"_t_{k}") for k in weights])
    offsets = totals.select(*partition_cols, "_part", *[before(f"_t_{k}").alias(f"_o_{k}") for k in weights])
    out = ranged.join(offsets, on=[*partition_cols, "_part"]).withColumns(
        {f"{k}_before": before(f"_w_{k}", "_part") + F.col(f"_o_{k}") for k in weights})
    return out.drop("_part", *[f"_w_{k}" for k in weights], *[f"_o_{k}" for k in weights])


def global_position(df: DataFrame, order_cols: Sequence[str], partition_cols: Sequence[str] = (),
                    name: str = "position", **kw) -> DataFrame:
    """0-based position of each row in ascending ``order_cols`` (per partition)."""
    out = running_totals(df, order_cols, {"_one": F.lit(1).cast("long")}, partition_cols, **kw)
    return out.withColumnRenamed("_one_before", name)


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float] | Column,
    **kw,
) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics
    (the NumPy default), without holding any group's values in one task.

    Returns one row per group and probability: ``group_cols..., q, value``.
    NULL values are ignored; groups with no values are absent.  Values are
    first collapsed to (value, count) pairs, so repeated values cost nothing.
    """
    group_cols = list(group_cols)
    v = df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col).cast("double")))
    counts = v.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = running_totals(counts, [value_col], {"_cnt": F.col("_cnt")}, group_cols, **kw)
    return percentiles_of_counts(ranked, group_cols, value_col, probs)


def percentiles_of_counts(ranked: DataFrame, group_cols: Sequence[str], value_col: str,
                          probs: Sequence[float] | Column) -> DataFrame:
    """``exact_percentiles`` of rows that are already collapsed to distinct values,
    each with its number of rows ``_cnt`` and the rows below it, ``_cnt_before``."""
    group_cols = list(group_cols)
    totals = ranked.groupBy(*group_cols).agg(F.sum("_cnt").alias("_total"))
    qs = probs if isinstance(probs, Column) else F.array(*[F.lit(float(q)) for q in probs])
    ranked = ranked.join(totals, on=group_cols, how="inner")
    start, stop = F.col("_cnt_before"), F.col("_cnt_before") + F.col("_cnt")

    def target(q: Column) -> Column:
        h = (F.col("_total") - 1).cast("double") * q
        lo = F.floor(h).cast("long")
        return F.struct(q.alias("q"), lo.alias("lo"),
                        F.least(lo + 1, F.col("_total") - 1).alias("hi"), (h - lo).alias("frac"))

    # Each percentile needs the values at two order statistics; a distinct
    # value answers a target when its run [before, before + cnt) covers it.
    # Only runs that cover some target emit a row, so nothing is multiplied.
    def covers(k: Column) -> Column:
        return (start <= k) & (k < stop)

    hits = ranked.select(*group_cols, value_col, "_cnt_before", "_cnt", F.explode(F.filter(
        F.transform(qs, target), lambda t: covers(t["lo"]) | covers(t["hi"]))).alias("t"))
    hits = hits.groupBy(*group_cols, F.col("t.q").alias("q")).agg(
        F.max(F.when(covers(F.col("t.lo")), F.col(value_col))).cast("double").alias("_x0"),
        F.max(F.when(covers(F.col("t.hi")), F.col(value_col))).cast("double").alias("_x1"),
        F.max("t.frac").alias("_frac"))
    return hits.select(*group_cols, "q",
                       (F.col("_x0") + F.col("_frac") * (F.col("_x1") - F.col("_x0"))).alias("value"))
