"""Drift sections against NumPy brute force on small windows, and the law
that a window compared with its own baseline shows no drift."""

import math
import random

import numpy as np
import pytest

from wardflow.operators import drift


def _frames(spark, base_values, window_values):
    rows = [("base", v) for v in base_values] + [("w1", v) for v in window_values]
    df = spark.createDataFrame(rows, "window_id string, x double")
    return df.where("window_id = 'w1'"), df.where("window_id = 'base'")


def _brute(base, win):
    base, win = np.array(base), np.array(win)
    edges = np.unique(np.percentile(base, [k * 10 for k in range(11)]))
    interior = edges[1:-1]
    nb = len(edges) - 1

    def shares(v):
        idx = np.array([np.sum(interior <= x) for x in v])
        return np.array([np.sum(idx == k) for k in range(nb)]) / len(v)

    e, a = np.maximum(shares(base), 1e-8), np.maximum(shares(win), 1e-8)
    psi = float(np.sum((a - e) * np.log(a / e)))
    grid = np.unique(np.concatenate([base, win]))
    ks = float(max(abs(np.searchsorted(np.sort(base), g, "right") / len(base)
                       - np.searchsorted(np.sort(win), g, "right") / len(win)) for g in grid))
    qs = [k for k in range(101)]
    wd = float(np.mean(np.abs(np.percentile(win, qs) - np.percentile(base, qs))))
    wass = wd / max(base.max() - base.min(), 1e-8)
    return psi, ks, wass


def test_numeric_drift_matches_numpy(spark):
    rnd = random.Random(21)
    base = [round(rnd.gauss(50, 10), 1) for _ in range(300)]
    win = [round(rnd.gauss(56, 12), 1) for _ in range(120)] + [200.0]  # one value beyond the baseline range
    w, b = _frames(spark, base, win)
    ref = drift.numeric_baseline(b, ["x"])
    got = drift.numeric_drift(w, b, ref, ["x"]).first()
    psi, ks, wass = _brute(base, win)
    assert got["values"] == len(win)
    assert got["psi"] == pytest.approx(psi, rel=1e-9)
    assert got["ks"] == pytest.approx(ks, rel=1e-9)
    assert got["wasserstein"] == pytest.approx(wass, rel=1e-9)
    assert got["mean_shift"] == pytest.approx(np.mean(win) - np.mean(base))
    assert got["median_shift"] == pytest.approx(np.median(win) - np.median(base))


def test_window_against_its_own_rows_shows_no_drift(spark):
    rnd = random.Random(4)
    vals = [float(rnd.randint(0, 20)) for _ in range(200)]
    w, _ = _frames(spark, [], vals)
    b = w
    got = drift.numeric_drift(w, b, drift.numeric_baseline(b, ["x"]), ["x"]).first()
    assert got["psi"] == pytest.approx(0.0, abs=1e-12)
    assert got["ks"] == pytest.approx(0.0, abs=1e-12)
    assert got["wasserstein"] == pytest.approx(0.0, abs=1e-12)
    assert got["status"] == "pass"


def test_categorical_drift_js_and_new_levels(spark):
    base = ["a"] * 60 + ["b"] * 40
    win = ["a"] * 20 + ["b"] * 20 + ["c"] * 10
    rows = [("base", v) for v in base] + [("w1", v) for v in win]
    df = spark.createDataFrame(rows, "window_id string, g string")
    got = drift.categorical_drift(df.where("window_id = 'w1'"), df.where("window_id = 'base'"), ["g"]).first()
    e = {"a": 0.6, "b": 0.4, "c": 1e-8}
    a = {"a": 0.4, "b": 0.4, "c": 0.2}
    js = 0.0
    for k in e:
        m = (e[k] + a[k]) / 2
        js += 0.5 * e[k] * math.log2(e[k] / m) + 0.5 * a[k] * math.log2(a[k] / m)
    assert got["js"] == pytest.approx(js, rel=1e-9)
    assert list(got["new_levels"]) == ["c"]


def test_numeric_drift_reads_each_sample_once(spark):
    """Bins, totals, ranks and quantiles all come from the values counted first."""
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    window, base = _frames(spark, [float(v) for v in range(60)], [float(v) for v in range(30, 70)])
    reference = drift.numeric_baseline(base, ["x"])
    windows = window.mapInArrow(counted, window.schema)
    result = drift.numeric_drift(windows, base, reference, ["x"])
    before = reads.value
    result.collect()
    assert reads.value - before <= 2 * 40  # the list of windows, for the bins and for the result
