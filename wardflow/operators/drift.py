"""Drift and operational monitoring of scored windows against a baseline.

Every check runs for all windows and all features in one job: features are
unpivoted to (feature, value) rows, the baseline is reduced to a small
per-feature reference table, and the window statistics are grouped by
(window, feature).  Exact quantiles and empirical CDFs use the distributed
helpers in :mod:`wardflow.operators.ordering`, so no window or feature is
gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.columns import grade, risk_band, worst_status
from wardflow.operators import metrics
from wardflow.operators.ordering import exact_percentiles, percentiles_of_counts, running_totals
from wardflow.sources.sinks import stored

EPS = 1e-8
NULL_LEVEL = "__null__"
DECILES = [k / 10 for k in range(11)]
PERCENTS = [k / 100 for k in range(101)]


BASELINE_GROUP = "baseline"


def unpivot(df: DataFrame, keys: Sequence[str], features: Sequence[str], cast: str) -> DataFrame:
    return df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast(cast).alias("value")) for f in features
    ])).alias("_u")).select(*keys, "_u.feature", "_u.value")


def numeric_baseline(baseline: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per numeric feature: missing rate, mean, median, population deviation,
    min, max and the distinct decile edges (mean -/+ 0.5 when constant)."""
    long = unpivot(baseline, [], features, "double").withColumn(
        "value", F.when(~F.isnan("value"), F.col("value")))
    stats = long.groupBy("feature").agg(
        F.avg(F.col("value").isNull().cast("double")).alias("missing_rate"),
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.count("value").alias("values"))
    q = exact_percentiles(long, ["feature"], "value", DECILES)
    edges = q.groupBy("feature").agg(F.array_sort(F.collect_list(F.struct("q", "value"))).alias("_q"))
    edges = edges.select("feature", F.array_distinct(F.transform("_q", lambda s: s["value"])).alias("_edges"),
                         F.filter("_q", lambda s: s["q"] == 0.5)[0]["value"].alias("median"))
    out = stats.join(edges, "feature", "left")
    constant = F.size("_edges") < 2
    return out.select(
        "feature", F.lit("numeric").alias("kind"), "missing_rate", "mean", "median", "std", "min", "max",
        F.when(F.col("_edges").isNull(), F.lit(None).cast("array<double>"))
        .when(constant, F.array(F.col("mean") - 0.5, F.col("mean") + 0.5)).otherwise(F.col("_edges")).alias("edges"))


def categorical_levels(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Share of each level (NULL as __null__) per key and feature."""
    long = unpivot(df, keys, features, "string").withColumn("level", F.coalesce("value", F.lit(NULL_LEVEL)))
    counts = long.groupBy(*keys, "feature", "level").agg(F.count(F.lit(1)).alias("_n"))
    totals = long.groupBy(*keys, "feature").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, [*keys, "feature"]).select(*keys, "feature", "level",
                                                          (F.col("_n") / F.col("_total")).alias("share"))


def categorical_baseline(baseline: DataFrame, features: Sequence[str]) -> DataFrame:
    shares = categorical_levels(baseline, [], features)
    miss = unpivot(baseline, [], features, "string").groupBy("feature").agg(
        F.avg(F.col("value").isNull().cast("double")).alias("missing_rate"))
    per = shares.groupBy("feature").agg(F.array_sort(F.collect_list(F.struct("level", "share"))).alias("_ls"))
    return per.join(miss, "feature").select(
        "feature", F.lit("categorical").alias("kind"), "missing_rate",
        F.transform("_ls", lambda s: s["level"]).alias("levels"),
        F.transform("_ls", lambda s: s["share"]).alias("shares"))


def bin_with_edges(value: Column, edges: Column) -> Column:
    """Bin index on sorted edges with open outer bins: the number of interior edges <= value."""
    interior = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    return F.size(F.filter(interior, lambda e: e <= value))


def psi_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """PSI per key from (keys, bin, e_n, a_n, e_total, a_total) rows covering every bin."""
    e = F.greatest(F.col("e_n") / F.col("e_total"), F.lit(EPS))
    a = F.greatest(F.col("a_n") / F.col("a_total"), F.lit(EPS))
    return counts.groupBy(*keys).agg(F.sum((a - e) * F.log(a / e)).alias("psi"))


def numeric_drift(windows: DataFrame, baseline_rows: DataFrame, reference: DataFrame, features: Sequence[str],
                  min_values: int = 5) -> DataFrame:
    """PSI, KS, normalised Wasserstein and mean and median shifts per (window, numeric feature)."""
    def clean(df, keys):
        return unpivot(df, keys, features, "double").where(F.col("value").isNotNull() & ~F.isnan("value"))

    w_long = clean(windows, ["window_id"])
    b_long = clean(baseline_rows, [])
    ref = reference.select("feature", "edges", F.col("mean").alias("b_mean"), F.col("median").alias("b_median"),
                           F.col("min").alias("b_min"), F.col("max").alias("b_max"))
    pairs = windows.select("window_id").distinct().select("window_id", F.explode(
        F.array(*[F.lit(f) for f in features])).alias("feature"))

    # Both samples collapse to (value, rows) and are ranked in one pass.  The baseline is a group of its own,
    # under a window id that no month can take.  It also lists the windows' values, with no rows, so that
    # its distribution can be read at each of them.  Every figure below comes from these rows.
    w_counts = w_long.groupBy("window_id", "feature", "value").agg(F.count(F.lit(1)).alias("_cnt"))
    b_counts = (b_long.withColumn("_cnt", F.lit(1).cast("long"))
                .unionByName(w_counts.select("feature", "value", F.lit(0).cast("long").alias("_cnt")))
                .groupBy("feature", "value").agg(F.sum("_cnt").alias("_cnt")))
    ranked = stored(running_totals(w_counts.unionByName(b_counts.withColumn("window_id", F.lit(BASELINE_GROUP))),
                                   ["value"], {"_cnt": F.col("_cnt")}, ["window_id", "feature"]), "drift-values")
    w_ranked, b_ranked = (ranked.where(side) for side in (
        F.col("window_id") != BASELINE_GROUP, F.col("window_id") == BASELINE_GROUP))

    # PSI over the baseline edges, every bin present on both sides.
    bins = pairs.join(ref, "feature").select("window_id", "feature", F.explode(
        F.sequence(F.lit(0), F.size("edges") - 2)).alias("bin"))
    bin_of = bin_with_edges(F.col("value"), F.col("edges")).alias("bin")
    edges = ref.select("feature", "edges")
    w_bins = w_ranked.join(edges, "feature").groupBy("window_id", "feature", bin_of).agg(F.sum("_cnt").alias("a_n"))
    b_bins = b_ranked.join(edges, "feature").groupBy("feature", bin_of).agg(F.sum("_cnt").alias("e_n"))
    w_tot = w_ranked.groupBy("window_id", "feature").agg(
        F.sum("_cnt").alias("a_total"), (F.sum(F.col("value") * F.col("_cnt")) / F.sum("_cnt")).alias("w_mean"))
    b_tot = b_ranked.groupBy("feature").agg(F.sum("_cnt").alias("e_total")).where(F.col("e_total") > 0)
    psi_in = (bins.join(w_bins, ["window_id", "feature", "bin"], "left").join(b_bins, ["feature", "bin"], "left")
              .join(w_tot, ["window_id", "feature"], "left").join(b_tot, "feature", "left")
              .fillna(0, ["a_n", "e_n"]))
    psi = psi_from_counts(psi_in.where((F.col("a_total") > 0) & (F.col("e_total") > 0)), ["window_id", "feature"])

    # KS: between two values of a window only the baseline's distribution moves, so the largest gap
    # is found at a window value or just below one.
    below, up_to = F.col("_cnt_before"), F.col("_cnt_before") + F.col("_cnt")
    b_cdf = b_ranked.select("feature", "value", below.alias("e_below"), up_to.alias("e_up_to"))
    cdf = (w_ranked.join(b_cdf, ["feature", "value"])
           .join(w_tot.select("window_id", "feature", "a_total"), ["window_id", "feature"]).join(b_tot, "feature"))
    gap = F.greatest(F.abs(F.col("e_below") / F.col("e_total") - below / F.col("a_total")),
                     F.abs(F.col("e_up_to") / F.col("e_total") - up_to / F.col("a_total")))
    ks = cdf.groupBy("window_id", "feature").agg(F.max(gap).alias("ks"))

    # Wasserstein over 101 exact quantiles, normalised by the baseline range.
    q = percentiles_of_counts(ranked, ["window_id", "feature"], "value", PERCENTS)
    wq = q.where(F.col("window_id") != BASELINE_GROUP).withColumnRenamed("value", "wv")
    bq = q.where(F.col("window_id") == BASELINE_GROUP).select("feature", "q", F.col("value").alias("bv"))
    wd = wq.join(bq, ["feature", "q"]).groupBy("window_id", "feature").agg(
        F.avg(F.abs(F.col("wv") - F.col("bv"))).alias("_wd"))
    w_med = wq.where(F.col("q") == 0.5).select("window_id", "feature", F.col("wv").alias("w_median"))

    out = (pairs.join(w_tot, ["window_id", "feature"], "left").join(ref, "feature", "left")
           .join(psi, ["window_id", "feature"], "left").join(ks, ["window_id", "feature"], "left")
           .join(wd, ["window_id", "feature"], "left").join(w_med, ["window_id", "feature"], "left"))
    values = F.coalesce(F.col("a_total"), F.lit(0)).cast("long")
    wass = F.col("_wd") / F.greatest(F.col("b_max") - F.col("b_min"), F.lit(EPS))
    status = F.when(values < min_values, "insufficient_evidence").otherwise(
        worst_status(grade(F.col("psi"), 0.10, 0.25), grade(wass, 0.10, 0.25)))
    return out.select("window_id", "feature", values.alias("values"), "psi",
                      F.when(values > 0, F.col("ks")).when(F.col("b_max").isNull(), 0.0).alias("ks"),
                      wass.alias("wasserstein"),
                      (F.col("w_mean") - F.col("b_mean")).alias("mean_shift"),
                      (F.col("w_median") - F.col("b_median")).alias("median_shift"), status.alias("status"))


def categorical_drift(windows: DataFrame, baseline_rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Jensen-Shannon divergence (base 2, floored shares) and new levels per (window, feature)."""
    w = categorical_levels(windows, ["window_id"], features).withColumnRenamed("share", "a")
    b = categorical_levels(baseline_rows, [], features).withColumnRenamed("share", "e")
    pairs = windows.select("window_id").distinct().select("window_id", F.explode(
        F.array(*[F.lit(f) for f in features])).alias("feature"))
    levels = (pairs.join(b.select("feature", "level"), "feature")
              .unionByName(w.select("window_id", "feature", "level")).distinct())
    j = levels.join(w, ["window_id", "feature", "level"], "left").join(b, ["feature", "level"], "left")
    e = F.greatest(F.coalesce("e", F.lit(0.0)), F.lit(EPS))
    a = F.greatest(F.coalesce("a", F.lit(0.0)), F.lit(EPS))
    m = (e + a) / 2
    kl = 0.5 * e * F.log2(e / m) + 0.5 * a * F.log2(a / m)
    out = j.groupBy("window_id", "feature").agg(
        F.sum(kl).alias("js"),
        F.array_sort(F.collect_list(F.when(F.col("e").isNull() & F.col("a").isNotNull(), F.col("level"))))
        .alias("new_levels"))
    return out.select("window_id", "feature", "js", "new_levels", grade("js", 0.10, 0.20).alias("status"))


def missingness_drift(windows: DataFrame, reference: DataFrame, features: Sequence[str],
                      baseline_complete: float) -> DataFrame:
    long = unpivot(windows, ["window_id"], features, "string")
    rates = long.groupBy("window_id", "feature").agg(F.avg(F.col("value").isNull().cast("double")).alias("rate"))
    ref = reference.select("feature", F.col("missing_rate").alias("_b"))
    per = rates.join(ref, "feature").withColumn("change", F.col("rate") - F.col("_b"))
    per = per.select("window_id", "feature", "rate", "change",
                     (F.col("change") / F.greatest(F.col("_b"), F.lit(EPS))).alias("relative_change"),
                     grade("change", 0.05, 0.15).alias("status"))
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    comp = windows.groupBy("window_id").agg(F.avg(complete.cast("double")).alias("rate"))
    comp = comp.select("window_id", F.lit("__complete_rows__").alias("feature"), "rate",
                       (F.col("rate") - F.lit(baseline_complete)).alias("change"),
                       ((F.col("rate") - F.lit(baseline_complete)) / F.greatest(F.lit(baseline_complete), F.lit(EPS)))
                       .alias("relative_change"),
                       grade(F.lit(baseline_complete) - F.col("rate"), 0.05, 0.15).alias("status"))
    return per.unionByName(comp)


def prediction_drift(windows: DataFrame, baseline_rows: DataFrame, p: str = "probability",
                     bins: int = 10) -> DataFrame:
    edges = metrics.bin_edges(bins)
    w = windows.withColumn("bin", metrics.bin_index(F.col(p), edges))
    b = baseline_rows.withColumn("bin", metrics.bin_index(F.col(p), edges))
    b_stats = b.agg(F.count(F.lit(1)).alias("e_total"), F.avg(p).alias("b_mean"),
                    F.avg((F.col(p) >= 0.5).cast("double")).alias("b_pos")).first()
    b_bins = b.groupBy("bin").agg(F.count(F.lit(1)).alias("e_n"))
    w_bins = w.groupBy("window_id", "bin").agg(F.count(F.lit(1)).alias("a_n"))
    grid = windows.select("window_id").distinct().select("window_id", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
                                                         .alias("bin"))
    w_stats = windows.groupBy("window_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(p).alias("w_mean"),
        F.avg((F.col(p) >= 0.5).cast("double")).alias("w_pos"),
        *[F.count_if(risk_band(F.col(p)) == band).alias(band) for band in ("low", "medium", "high")])
    psi_in = (grid.join(w_bins, ["window_id", "bin"], "left").join(b_bins, "bin", "left").fillna(0, ["a_n", "e_n"])
              .join(w_stats.select("window_id", F.col("rows").alias("a_total")), "window_id")
              .withColumn("e_total", F.lit(b_stats["e_total"])))
    psi = psi_from_counts(psi_in, ["window_id"])
    out = w_stats.join(psi, "window_id", "left")
    mean_shift = F.abs(F.col("w_mean") - F.lit(b_stats["b_mean"]))
    pos_shift = F.abs(F.col("w_pos") - F.lit(b_stats["b_pos"]))
    status = worst_status(grade("psi", 0.10, 0.25), grade(mean_shift, 0.05, 0.15), grade(pos_shift, 0.05, 0.15))
    return out.select("window_id", "rows", "psi", mean_shift.alias("mean_shift"),
                      pos_shift.alias("positive_rate_shift"), "low", "medium", "high", status.alias("status"))


def _labelled_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    conf = metrics.confusion_metrics(df, keys).select(*keys, "recall", "specificity")
    rank = metrics.ranking_metrics(df, keys).select(*keys, "roc_auc", "average_precision", "positives",
                                                    "negatives")
    loss = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("labels"),
                                 F.avg(F.pow(F.col("p") - F.col("label").cast("double"), 2)).alias("brier"),
                                 F.abs(F.avg(F.col("label").cast("double")) - F.avg("p")).alias("gap"))
    return conf.join(rank, keys).join(loss, keys)


def performance_and_calibration(windows: DataFrame, baseline_rows: DataFrame, min_labels: int = 30,
                                min_per_class: int = 5) -> tuple[DataFrame, DataFrame]:
    """Performance drift and calibration drift per labelled window."""
    def labelled(df):
        return df.where(F.col("label").isNotNull()).withColumn("p", metrics.clipped("probability"))

    w, b = labelled(windows), labelled(baseline_rows).withColumn("_all", F.lit(1))
    wm = _labelled_metrics(w, ["window_id"])
    bm = _labelled_metrics(b, ["_all"]).first()
    ece = metrics.calibration_error(metrics.reliability_bins(w, ["window_id"]), ["window_id"])
    wm = wm.withColumns({
        "_few": (F.col("labels") < min_labels) | (F.col("positives") < min_per_class)
        | (F.col("negatives") < min_per_class),
        "_thin": (F.col("labels") < min_labels) | (F.col("positives") == 0) | (F.col("negatives") == 0)})
    few, thin = F.col("_few"), F.col("_thin")

    def drop(c):
        return F.when(~few, F.lit(bm[c]) - F.col(c))

    perf = wm.select(
        "window_id", F.col("labels").cast("long").alias("labels"),
        drop("average_precision").alias("ap_drop"), drop("roc_auc").alias("roc_auc_drop"),
        drop("recall").alias("recall_drop"), drop("specificity").alias("specificity_drop"),
        F.when(~few, F.col("brier") - F.lit(bm["brier"])).alias("brier_rise"), "_few")
    perf = perf.withColumn("status", F.when(F.col("_few"), "insufficient_evidence").otherwise(worst_status(
        grade("ap_drop", 0.05, 0.15), grade("roc_auc_drop", 0.05, 0.15), grade("recall_drop", 0.05, 0.15),
        grade("specificity_drop", 0.05, 0.15), grade("brier_rise", 0.03, 0.08)))).drop("_few")
    cal = wm.join(ece, "window_id", "left").select(
        "window_id", F.col("labels").cast("long").alias("labels"),
        F.when(~thin, F.col("brier") - F.lit(bm["brier"])).alias("brier_rise"),
        F.when(~thin, F.col("gap") - F.lit(bm["gap"])).alias("gap_rise"), "ece", "_thin")
    cal = cal.withColumn("status", F.when(F.col("_thin"), "insufficient_evidence").otherwise(
        worst_status(grade("brier_rise", 0.03, 0.08), grade("gap_rise", 0.03, 0.08)))).drop("_thin")
    return perf, cal


def schema_drift(expected: T.StructType, actual: T.StructType) -> list[tuple[str, str, str]]:
    """One row per column in either schema: missing, extra, type_changed, moved or none."""
    e_pos = {f.name: (i, f.dataType) for i, f in enumerate(expected.fields)}
    a_pos = {f.name: (i, f.dataType) for i, f in enumerate(actual.fields)}
    rows = []
    for name in list(e_pos) + [n for n in a_pos if n not in e_pos]:
        if name not in a_pos:
            rows.append((name, "missing", "critical"))
        elif name not in e_pos:
            rows.append((name, "extra", "critical"))
        elif e_pos[name][1] != a_pos[name][1]:
            rows.append((name, "type_changed", "critical"))
        elif e_pos[name][0] != a_pos[name][0]:
            rows.append((name, "moved", "warning"))
        else:
            rows.append((name, "none", "pass"))
    return rows


def load_event_log(events: DataFrame) -> DataFrame:
    """Distinct whole events with their copy count and a quarantine flag."""
    cols = events.columns
    distinct = events.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    lat = F.col("latency_ms")
    bad = F.col("timestamp").isNull() | lat.isNull() | F.isnan(lat) | (lat < 0)
    return distinct.withColumn("quarantined", bad)


def operational_metrics(events: DataFrame, keys: Sequence[str], min_p99: int = 20) -> DataFrame:
    """Error rate, exact latency percentiles and special-event counts per key.

    Every event needs a latency, which events that are not quarantined have.
    Events of equal latency collapse first, and all figures come from those rows.
    """
    keys = list(keys)
    per_latency = events.groupBy(*keys, "latency_ms").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~F.coalesce(F.col("success"), F.lit(False))).alias("errors"),
        F.count_if(F.col("review_mode") == F.lit(True)).alias("review_mode_events"),
        F.count_if(F.col("registry_version").isNull()).alias("unknown_version_events"),
        F.count_if(F.col("probability").isNull()).alias("no_probability_events"))
    ranked = running_totals(per_latency.withColumn("_cnt", F.col("events")), ["latency_ms"], {"_cnt": F.col("_cnt")}, keys)
    counts = ranked.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in (
        "events", "errors", "review_mode_events", "unknown_version_events", "no_probability_events")])
    q = percentiles_of_counts(ranked, keys, "latency_ms", [0.5, 0.95, 0.99])
    lat = q.groupBy(*keys).agg(*[F.max(F.when(F.col("q") == v, F.col("value"))).alias(n)
                                 for v, n in ((0.5, "latency_p50"), (0.95, "latency_p95"), (0.99, "_p99"))])
    out = counts.join(lat, keys, "left")
    error_rate = F.col("errors") / F.col("events")
    return out.select(*keys, "events", "errors", error_rate.alias("error_rate"), "latency_p50", "latency_p95",
                      F.when(F.col("events") >= min_p99, F.col("_p99")).alias("latency_p99"),
                      "review_mode_events", "unknown_version_events", "no_probability_events",
                      grade(error_rate, 0.01, 0.05).alias("error_status"),
                      grade("latency_p95", 500, 1000).alias("latency_status"))
