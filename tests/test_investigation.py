"""The monitoring drill trips what it should, and the parts of a score shift add up to it."""

import pytest

from wardflow.plans import investigation


def test_every_check_catches_its_drifted_copy(spark, sf001):
    rows = {r.scenario: r for r in investigation.monitoring_drill(spark, sf001).collect()}
    assert set(rows) == {"none", *investigation.INTENDED}
    none = rows["none"]
    assert (none.decision, none.critical_sections, none.warning_sections, none.caught) == ("pass", [], [], True)
    assert {name for name, r in rows.items() if not r.caught} == set()
    assert rows["drop_column"].decision == "invalid_window"
    assert rows["drop_column"].critical_sections == ["schema"]


def test_effects_add_up_to_the_shift(spark):
    columns = "window_id string, probability double, admission_type string, postcode_region string, primary_diagnosis_group string"
    baseline = spark.createDataFrame([("a", 0.2, "x", "n", None), ("a", 0.6, "y", "n", None), ("a", 0.4, "y", "s", "g")], columns)
    windows = spark.createDataFrame([("b", 0.9, "x", "n", "new"), ("b", 0.1, "x", None, "g"), ("c", 0.5, "z", "N", None)], columns)
    rows = investigation.score_shift_by_level(windows, baseline).collect()
    for window, mean in (("b", 0.5), ("c", 0.5)):
        for dimension in ("admission_type", "postcode_region", "primary_diagnosis_group"):
            effects = [r.mix_effect + r.score_effect for r in rows if (r.window_id, r.dimension) == (window, dimension)]
            assert sum(effects) == pytest.approx(mean - 0.4)
    absent = next(r for r in rows if (r.window_id, r.level) == ("c", "x"))
    assert (absent.window_share, absent.window_mean, absent.score_effect) == (0, None, 0)
