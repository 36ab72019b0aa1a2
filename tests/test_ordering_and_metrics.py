"""Distributed ordering helpers and ranking metrics against brute force on
small inputs with ties, NULLs, a hot group and a single-class group."""

import math
import random

import numpy as np
import pytest

from wardflow.operators import metrics
from wardflow.operators.ordering import exact_percentiles, global_position, running_totals
from wardflow.sources.tables import first_per_key


def test_running_totals_many_parts_match_cumulative_sums(spark):
    rnd = random.Random(7)
    # One hot group holds most rows, so it is spread over many buckets.
    rows = [("hot" if i % 4 else f"g{i % 3}", i, rnd.randint(0, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, k int, w int")
    got = running_totals(df, ["k"], {"w": df["w"]}, ["g"], parts=9).select("g", "k", "w_before")
    got = {(r["g"], r["k"]): r["w_before"] for r in got.collect()}
    acc: dict[str, int] = {}
    for g, k, w in sorted(rows, key=lambda r: (r[0], r[1])):
        assert got[(g, k)] == acc.get(g, 0)
        acc[g] = acc.get(g, 0) + w


def test_global_position_is_a_dense_zero_based_order(spark):
    df = spark.createDataFrame([(i * 7 % 101, ) for i in range(101)], "k int")
    pos = global_position(df, ["k"], parts=9).orderBy("k").collect()
    assert [r["position"] for r in pos] == list(range(101))


def test_exact_percentiles_interpolate_like_numpy(spark):
    values = [1.0, 2.0, 2.0, 4.0, 10.0, None, float("nan"), 7.5, 7.5, 7.5]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 3.0)], "g string, v double")
    got = {(r["g"], round(r["q"], 2)): r["value"]
           for r in exact_percentiles(df, ["g"], "v", [0.0, 0.5, 0.95, 1.0], parts=9).collect()}
    clean = [v for v in values if v is not None and not math.isnan(v)]
    for q in (0.0, 0.5, 0.95, 1.0):
        assert got[("a", q)] == pytest.approx(float(np.percentile(clean, q * 100)))
        assert got[("b", q)] == 3.0


def test_first_per_key_keeps_the_earliest_source_row(spark):
    rows = [("k1", "x", "f1", 3), ("k1", "y", "f1", 1), ("k2", "z", "f0", 9), (None, "n", "f0", 0)]
    df = spark.createDataFrame(rows, "id string, v string, _source_file string, _source_row long")
    got = {r["id"]: r["v"] for r in first_per_key(df, ["id"]).collect()}
    assert got == {"k1": "y", "k2": "z"}


def _brute_auc_ap(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    ap = 0.0
    for t in sorted(set(scores), reverse=True):
        sel = [y for s, y in zip(scores, labels) if s >= t]
        hits = sum(1 for s, y in zip(scores, labels) if s == t and y)
        if hits:
            ap += hits * (sum(sel) / len(sel))
    return auc, ap / len(pos)


def test_ranking_metrics_match_pairwise_counts(spark):
    rnd = random.Random(3)
    scores = [round(rnd.random(), 1) for _ in range(300)]  # rounding makes many ties
    labels = [rnd.random() < s for s in scores]
    df = spark.createDataFrame([("m", s, y) for s, y in zip(scores, labels)] + [("one_class", 0.3, True)],
                               "m string, p double, label boolean")
    got = {r["m"]: r for r in metrics.ranking_metrics(df, ["m"], parts=9).collect()}
    auc, ap = _brute_auc_ap(scores, labels)
    assert got["m"]["roc_auc"] == pytest.approx(auc)
    assert got["m"]["average_precision"] == pytest.approx(ap)
    assert got["one_class"]["roc_auc"] is None
    assert got["one_class"]["average_precision"] == pytest.approx(1.0)


def test_threshold_sweep_matches_direct_counts(spark):
    rnd = random.Random(11)
    rows = [("m", round(rnd.random(), 2), rnd.random() < 0.3) for _ in range(200)]
    df = spark.createDataFrame(rows, "m string, p double, label boolean")
    sweep = {round(r["threshold"], 2): r for r in metrics.threshold_sweep(df, ["m"]).collect()}
    assert len(sweep) == 17
    for t, r in sweep.items():
        tp = sum(1 for _, p, y in rows if p >= t and y)
        fp = sum(1 for _, p, y in rows if p >= t and not y)
        fn = sum(1 for _, p, y in rows if p < t and y)
        assert (r["tp"], r["fp"], r["fn"]) == (tp, fp, fn)
        assert r["cost"] == 5 * fn + fp


def test_select_threshold_by_cost_falls_back_without_recall(spark):
    df = spark.createDataFrame([("m", 0.05, True), ("m", 0.05, False)], "m string, p double, label boolean")
    got = metrics.select_threshold_by_cost(metrics.threshold_sweep(df, ["m"]), ["m"]).first()
    assert got["threshold"] == 0.5 and got["qualified"] is False
