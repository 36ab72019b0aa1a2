"""Evaluation of scored sets: threshold metrics, ranking metrics, losses,
calibration, bootstrap intervals, threshold selection and subgroup reports.

A scored set is any frame with group columns (model, window, split, ...), a
boolean label and a probability.  Every metric is computed for all groups in
one job.  Ranking metrics (ROC AUC, average precision) reduce rows to
distinct scores per group first and then take running sums with
``running_totals``; no group is ever sorted inside a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.columns import clip
from wardflow.operators.ordering import running_totals

EPS = 1e-6
THRESHOLDS = tuple(round(0.10 + 0.05 * i, 10) for i in range(17))
FN_COST, FP_COST = 5, 1


def clipped(p: str | Column) -> Column:
    return clip(p, EPS, 1.0 - EPS)


def _div(num: Column, den: Column) -> Column:
    """num / den as double; 0 when the denominator is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def confusion_counts(df: DataFrame, groups: Sequence[str], label: str = "label", p: str = "p",
                     threshold: float | Column = 0.5, weight: Column | None = None) -> DataFrame:
    """tp, fp, tn, fn per group at ``p >= threshold`` (optionally weighted)."""
    w = weight if weight is not None else F.lit(1)
    pos, y = F.col(p) >= threshold, F.col(label)
    agg = F.sum if weight is not None else (lambda c: F.sum(c).cast("long"))
    return df.groupBy(*groups).agg(
        agg(F.when(pos & y, w).otherwise(0)).alias("tp"),
        agg(F.when(pos & ~y, w).otherwise(0)).alias("fp"),
        agg(F.when(~pos & ~y, w).otherwise(0)).alias("tn"),
        agg(F.when(~pos & y, w).otherwise(0)).alias("fn"))


def rates(tp: Column, fp: Column, tn: Column, fn: Column) -> dict[str, Column]:
    """Threshold metrics from counts; zero denominators give 0."""
    n = tp + fp + tn + fn
    precision, recall = _div(tp, tp + fp), _div(tp, tp + fn)
    specificity = _div(tn, tn + fp)
    has_pos, has_neg = (tp + fn) > 0, (tn + fp) > 0
    balanced = (F.when(has_pos & has_neg, (recall + specificity) / 2)
                .when(has_pos, recall).when(has_neg, specificity).otherwise(F.lit(0.0)))
    return {
        "accuracy": _div(tp + tn, n),
        "precision": precision,
        "recall": recall,
        "specificity": specificity,
        "f1": _div(2 * tp, 2 * tp + fp + fn),
        "npv": _div(tn, tn + fn),
        "balanced_accuracy": balanced,
        "predicted_positive_rate": _div(tp + fp, n),
        "fpr": _div(fp, fp + tn),
        "fnr": _div(fn, fn + tp),
    }


def confusion_metrics(df: DataFrame, groups: Sequence[str], label: str = "label", p: str = "p",
                      threshold: float = 0.5) -> DataFrame:
    c = confusion_counts(df, groups, label, p, threshold)
    r = rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    return c.select(*groups, "tp", "fp", "tn", "fn",
                    *[r[k].alias(k) for k in ("accuracy", "precision", "recall", "specificity", "f1", "npv",
                                              "balanced_accuracy", "predicted_positive_rate")],
                    (FN_COST * F.col("fn") + FP_COST * F.col("fp")).cast("long").alias("cost"))


def ranking_metrics(df: DataFrame, groups: Sequence[str], label: str = "label", p: str = "p",
                    weight: Column | None = None, **kw) -> DataFrame:
    """ROC AUC (ties count half) and step-wise average precision per group.

    Rows collapse to (group, distinct score) with positive and negative
    weights; running sums in descending score order give, for each score,
    the positives and negatives ranked strictly above it.
    """
    groups = list(groups)
    w = weight if weight is not None else F.lit(1).cast("long")
    per_score = (df.groupBy(*groups, F.col(p).alias("_p"))
                 .agg(F.sum(F.when(F.col(label), w).otherwise(0)).alias("_pos"),
                      F.sum(F.when(~F.col(label), w).otherwise(0)).alias("_neg"))
                 .withColumn("_desc", -F.col("_p")))
    ranked = running_totals(per_score, ["_desc"], {"pos": F.col("_pos"), "neg": F.col("_neg")}, groups, **kw)
    tp = F.col("pos_before") + F.col("_pos")
    fp = F.col("neg_before") + F.col("_neg")
    sums = ranked.groupBy(*groups).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_neg").cast("double") * (F.col("pos_before") + F.col("_pos") / 2.0)).alias("_auc"),
        F.sum(F.when(F.col("_pos") > 0, F.col("_pos") * tp.cast("double") / (tp + fp))).alias("_ap"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return sums.select(
        *groups, "positives", "negatives",
        F.when(both, F.col("_auc") / (F.col("positives").cast("double") * F.col("negatives"))).alias("roc_auc"),
        F.when(F.col("positives") > 0, F.coalesce(F.col("_ap"), F.lit(0.0)) / F.col("positives"))
        .alias("average_precision"))


def probability_losses(df: DataFrame, groups: Sequence[str], label: str = "label", p: str = "p") -> DataFrame:
    y = F.col(label).cast("double")
    q = clip(F.col(p), 1e-8, 1 - 1e-8)
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col(p) - y, 2)).alias("brier"),
        F.avg(-(y * F.log(q) + (1 - y) * F.log(1 - q))).alias("log_loss"))


def bin_edges(bins: int) -> list[float]:
    return [k / bins for k in range(bins + 1)]


def bin_index(p: Column, edges: list[float]) -> Column:
    """Left-closed equal-width bins on explicit edges; the last bin also holds the top edge.
    Values below the first edge fall in bin 0 and above the last in the last bin."""
    last = len(edges) - 2
    expr = F.when(p >= edges[last], last)
    for k in range(last - 1, 0, -1):
        expr = expr.when(p >= edges[k], k)
    return expr.otherwise(0)


def reliability_bins(df: DataFrame, groups: Sequence[str], label: str = "label", p: str = "p",
                     bins: int = 5) -> DataFrame:
    groups = list(groups)
    edges = bin_edges(bins)
    counted = (df.withColumn("bin", bin_index(F.col(p), edges)).groupBy(*groups, "bin")
               .agg(F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean_score"),
                    F.avg(F.col(label).cast("double")).alias("observed_rate")))
    all_bins = F.array(*[F.struct(F.lit(k).alias("bin"), F.lit(edges[k]).alias("lower"),
                                  F.lit(edges[k + 1]).alias("upper")) for k in range(bins)])
    grid = (df.select(*groups).distinct().select(*groups, F.explode(all_bins).alias("_b"))
            .select(*groups, "_b.bin", "_b.lower", "_b.upper"))
    out = grid.join(counted, [*groups, "bin"], "left")
    return out.select(*groups, "bin", "lower", "upper",
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      F.coalesce("mean_score", F.lit(0.0)).alias("mean_score"),
                      F.coalesce("observed_rate", F.lit(0.0)).alias("observed_rate"))


def calibration_error(reliability: DataFrame, groups: Sequence[str]) -> DataFrame:
    return reliability.groupBy(*groups).agg(
        F.sum("rows").alias("_n"),
        F.sum(F.col("rows") * F.abs(F.col("observed_rate") - F.col("mean_score"))).alias("_gap")
    ).select(*groups, F.when(F.col("_n") > 0, F.col("_gap") / F.col("_n")).otherwise(F.lit(0.0)).alias("ece"))


def calibration_line(df: DataFrame, groups: Sequence[str], label: str = "label", p: str = "p") -> DataFrame:
    y = F.col(label).cast("double")
    s = df.groupBy(*groups).agg(
        F.avg(y - F.col(p)).alias("_icpt"), F.covar_pop(F.col(p), y).alias("_cov"),
        F.var_pop(F.col(p)).alias("_var"), F.min(y).alias("_ymin"), F.max(y).alias("_ymax"))
    two = F.col("_ymin") != F.col("_ymax")
    return s.select(*groups, F.when(two, F.col("_icpt")).alias("intercept"),
                    F.when(two & (F.col("_var") > 0), F.col("_cov") / F.col("_var")).alias("slope"))


def threshold_sweep(df: DataFrame, groups: Sequence[str], label: str = "label", p: str = "p",
                    thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Confusion metrics at each threshold from one pass over the rows.

    Rows are counted per (group, number of thresholds at or below the score),
    a table of at most len(thresholds)+1 rows per group; each threshold's
    counts are sums over that small table.
    """
    groups = list(groups)
    ts = sorted(thresholds)
    level = sum((F.col(p) >= t).cast("int") for t in ts)
    counted = df.groupBy(*groups, level.alias("_lvl")).agg(
        F.count_if(F.col(label)).alias("_pos"), F.count_if(~F.col(label)).alias("_neg"))
    grid = F.array(*[F.struct(F.lit(i + 1).alias("_need"), F.lit(float(t)).alias("threshold"))
                     for i, t in enumerate(ts)])
    j = counted.select("*", F.explode(grid).alias("_g")).select("*", "_g._need", "_g.threshold").drop("_g")
    c = j.groupBy(*groups, "threshold").agg(
        F.sum(F.when(F.col("_lvl") >= F.col("_need"), F.col("_pos")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(F.col("_lvl") >= F.col("_need"), F.col("_neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(F.col("_lvl") < F.col("_need"), F.col("_neg")).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(F.col("_lvl") < F.col("_need"), F.col("_pos")).otherwise(0)).cast("long").alias("fn"))
    r = rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    return c.select(*groups, "threshold", "tp", "fp", "tn", "fn",
                    *[r[k].alias(k) for k in ("precision", "recall", "specificity", "f1", "balanced_accuracy")],
                    (FN_COST * F.col("fn") + FP_COST * F.col("fp")).cast("long").alias("cost"))


def select_threshold(sweep: DataFrame, groups: Sequence[str], min_recall: float = 0.8) -> DataFrame:
    """Recall >= min_recall (all thresholds when none qualify); then highest
    precision, lowest cost, lowest threshold."""
    groups = list(groups)
    ok = F.col("recall") >= min_recall
    s = sweep.withColumn("_met", F.max(ok.cast("int")).over(Window.partitionBy(*groups)) == 1)
    s = s.where(ok | ~F.col("_met"))
    best = s.groupBy(*groups).agg(F.min_by(
        F.struct("threshold", "precision", "recall", "cost", "_met"),
        F.struct(-F.col("precision"), F.col("cost"), F.col("threshold"))).alias("b"))
    return best.select(*groups, "b.threshold", "b.precision", "b.recall", "b.cost",
                       F.col("b._met").alias("met_recall"))


def select_threshold_by_cost(sweep: DataFrame, groups: Sequence[str], min_recall: float = 0.7,
                             fallback: float = 0.5) -> DataFrame:
    groups = list(groups)
    ok = sweep.where(F.col("recall") >= min_recall).groupBy(*groups).agg(
        F.min_by("threshold", F.struct("cost", "threshold")).alias("_t"))
    keys = sweep.select(*groups).distinct()
    return keys.join(ok, groups, "left").select(
        *groups, F.coalesce("_t", F.lit(fallback)).alias("threshold"), F.col("_t").isNotNull().alias("qualified"))


BOOTSTRAP_METRICS = ("roc_auc", "average_precision", "recall", "precision", "brier")


SCORE_CELLS = 10_000


def bootstrap_intervals(df: DataFrame, groups: Sequence[str], label: str = "label", p: str = "p",
                        threshold: float = 0.5, seed: int = 42, resamples: int = 50) -> DataFrame:
    """2.5th and 97.5th percentiles of five metrics over bootstrap resamples.

    Rows are first counted per label and score, to 1/10,000, so a resample draws
    counts and copies no row.  Scores in one such cell rank as ties, which moves a
    metric by far less than its interval is wide; recall and precision are exact.
    Resamples holding one class are skipped.
    """
    groups = list(groups)
    y = F.col(label).cast("int")
    cells = df.groupBy(*groups, F.floor(clip(F.col(p), 0.0, 1.0) * SCORE_CELLS).alias("cell"),
                       (F.col(p) >= threshold).alias("flagged"), y.alias("y")).agg(
        F.count("*").alias("n"), F.sum(F.pow(F.col(p) - y, 2)).alias("squared_error"))
    kinds = ", ".join(f"{g} {df.schema[g].dataType.simpleString()}" for g in groups)

    def intervals(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        values = _resampled_metrics(counts, seed, resamples)
        bounds = np.percentile(values, [2.5, 97.5], axis=1).T if values.shape[1] else []
        return pd.DataFrame([(*key, name, low, high, values.shape[1])
                             for name, (low, high) in zip(BOOTSTRAP_METRICS, bounds)],
                            columns=[*groups, "metric", "lower", "upper", "used"])

    return cells.groupBy(*groups).applyInPandas(intervals, f"{kinds}, metric string, lower double, upper double, used int")


def _resampled_metrics(cells: pd.DataFrame, seed: int, resamples: int) -> np.ndarray:
    """One row per bootstrap metric and one column per resample that holds both classes."""
    cells = cells.sort_values(["cell", "flagged", "y"], ascending=False)
    n, y, flagged = (cells[c].to_numpy() for c in ("n", "y", "flagged"))
    drawn = np.random.default_rng(seed).multinomial(n.sum(), n / n.sum(), size=resamples)
    positives = (drawn * y).sum(axis=1)
    drawn = drawn[(positives > 0) & (positives < n.sum())]
    starts = np.flatnonzero(np.diff(cells["cell"].to_numpy(), prepend=-1))
    pos, neg = (np.add.reduceat(drawn * side, starts, axis=1) for side in (y, 1 - y))
    tp, fp = pos.cumsum(axis=1), neg.cumsum(axis=1)
    total, others = tp[:, -1], fp[:, -1]
    hits, alarms = (drawn * (y * flagged)).sum(axis=1), (drawn * flagged).sum(axis=1)
    return np.array([
        (neg * (tp - pos / 2)).sum(axis=1) / (total * others),
        (pos * tp / np.maximum(tp + fp, 1)).sum(axis=1) / total,
        hits / total,
        hits / np.maximum(alarms, 1),
        (drawn * (cells["squared_error"].to_numpy() / n)).sum(axis=1) / n.sum()])


def subgroup_columns(age: str = "age", sex: str = "sex", decile: str = "deprivation_decile") -> dict[str, Column]:
    """Right-closed bands on raw values: age at 39, 64, 79; deprivation at 3, 7, 10."""
    a, d = F.col(age), F.col(decile)
    return {
        "sex": F.col(sex),
        "age_band": (F.when(a.isNull() | (a < 18), "missing").when(a <= 39, "18-39").when(a <= 64, "40-64")
                     .when(a <= 79, "65-79").otherwise("80+")),
        "deprivation_band": (F.when(d.between(1, 3), "1-3").when(d.between(4, 7), "4-7")
                             .when(d.between(8, 10), "8-10").otherwise("missing")),
    }


def subgroup_metrics(df: DataFrame, groups: Sequence[str], dims: dict[str, Column], label: str = "label",
                     p: str = "p", threshold: float = 0.5, min_rows: int = 10) -> DataFrame:
    """Rates and errors per (group, dimension, value); small groups show only their count."""
    groups = list(groups)
    long = df.select(*groups, label, p, F.explode(F.array(*[
        F.struct(F.lit(k).alias("dimension"), v.cast("string").alias("group_value")) for k, v in dims.items()
    ])).alias("_d")).select(*groups, label, p, "_d.dimension", "_d.group_value")
    keys = [*groups, "dimension", "group_value"]
    c = confusion_counts(long, keys, label, p, threshold)
    extra = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col(label).cast("double")).alias("prevalence"),
        F.avg(p).alias("mean_score"), F.avg(F.pow(F.col(p) - F.col(label).cast("double"), 2)).alias("brier"))
    j = _null_safe_join(c, extra, keys)
    r = rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    big = F.col("rows") >= min_rows
    metric_cols = {"prevalence": F.col("prevalence"), "mean_score": F.col("mean_score"),
                   "recall": r["recall"], "specificity": r["specificity"], "precision": r["precision"],
                   "fpr": r["fpr"], "fnr": r["fnr"], "brier": F.col("brier")}
    return j.select(*keys, "rows", (~big).alias("suppressed"),
                    *[F.when(big, v).alias(k) for k, v in metric_cols.items()])


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def subgroup_disparity(metrics: DataFrame, groups: Sequence[str]) -> DataFrame:
    groups = list(groups)
    used = ~F.col("suppressed")
    s = metrics.groupBy(*groups, "dimension").agg(
        F.count_if(F.col("suppressed")).alias("suppressed_groups"),
        F.count_if(used).alias("compared_groups"),
        *[(F.max(F.when(used, F.col(m))) - F.min(F.when(used, F.col(m)))).alias(f"_{m}")
          for m in ("recall", "fnr", "brier")])
    two = F.col("compared_groups") >= 2
    return s.select(*groups, "dimension",
                    F.when(two, F.col("_recall")).alias("recall_gap"),
                    F.when(two, F.col("_fnr")).alias("fnr_gap"),
                    F.when(two, F.col("_brier")).alias("brier_gap"),
                    "suppressed_groups", "compared_groups")


EXEMPLAR_REASONS = ("highest_risk", "lowest_risk", "nearest_threshold", "first_false_positive",
                    "first_false_negative")


def exemplar_rows(df: DataFrame, groups: Sequence[str], id_col: str, label: str = "label", p: str = "p",
                  threshold: float = 0.5) -> DataFrame:
    """One exemplar per reason; an id chosen for an earlier reason is skipped.

    Each reason needs at most as many candidates as there are earlier
    reasons plus one; a row_number filter lets Spark keep only those per
    partition before shuffling (a group-limit plan), so only a handful of
    rows per group is ever moved.
    """
    groups = list(groups)
    k = len(EXEMPLAR_REASONS)
    orders = {
        "highest_risk": (F.lit(True), [F.col(p).desc(), F.col(id_col)]),
        "lowest_risk": (F.lit(True), [F.col(p).asc(), F.col(id_col)]),
        "nearest_threshold": (F.lit(True), [F.abs(F.col(p) - threshold).asc(), F.col(id_col)]),
        "first_false_positive": ((F.col(p) >= threshold) & ~F.col(label), [F.col(id_col)]),
        "first_false_negative": ((F.col(p) < threshold) & F.col(label), [F.col(id_col)]),
    }
    parts = []
    for i, reason in enumerate(EXEMPLAR_REASONS):
        cond, order = orders[reason]
        w = Window.partitionBy(*groups).orderBy(*order)
        parts.append(df.where(cond).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
                     .select(*groups, F.lit(i).alias("_reason_pos"), F.lit(reason).alias("reason"), "_rank",
                             F.struct(F.col(id_col).alias("id"), F.col(p).alias("probability"),
                                      F.col(label).alias("label")).alias("c")))
    cands = parts[0]
    for q in parts[1:]:
        cands = cands.unionByName(q)
    per_reason = cands.groupBy(*groups, "_reason_pos", "reason").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rank", "c"))), lambda x: x["c"]).alias("cands"))
    per_group = per_reason.groupBy(*groups).agg(
        F.array_sort(F.collect_list(F.struct("_reason_pos", "reason", "cands"))).alias("rs"))
    empty = F.array().cast("array<struct<reason:string,id:string,probability:double,label:boolean>>")

    def step(acc, r):
        taken = F.transform(acc, lambda a: a["id"])
        free = F.filter(r["cands"], lambda c: ~F.array_contains(taken, c["id"]))
        pick = F.transform(F.slice(free, 1, 1), lambda c: F.struct(
            r["reason"].alias("reason"), c["id"].alias("id"), c["probability"].alias("probability"),
            c["label"].alias("label")))
        return F.concat(acc, pick)

    chosen = per_group.select(*groups, F.explode(F.aggregate("rs", empty, step)).alias("e"))
    return chosen.select(*groups, "e.reason", F.col("e.id").alias(id_col), "e.probability", "e.label")
