"""Defects injected into clean patients are all found by the checks."""

from pyspark.sql import functions as F

from wardflow.operators import quality
from wardflow.sources.tables import first_per_key, read_source


def test_checks_find_every_injected_defect(spark, sf001):
    pats = first_per_key(read_source(spark, sf001, "patients", True), ["patient_id"])
    clean = pats.where(F.col("deprivation_decile").between(1, 10)).drop("_source_file", "_source_row")
    corrupted, ledger = quality.inject_defects(clean, seed=7)
    rows = ledger.collect()
    assert {r["rule"] for r in rows} == {"null_decile", "duplicate_row", "age_out_of_range"}
    rules = {name: cond for name, _, cond in quality.domain_rules()["patients"]}
    flagged = {(r["patient_id"], name) for name in ("missing_deprivation_decile", "age_out_of_range")
               for r in corrupted.where(rules[name]).select("patient_id").collect()}
    dups = {r["key_value"] for r in quality.duplicate_keys({"patients": corrupted}).collect()}
    for r in rows:
        if r["rule"] == "null_decile":
            assert (r["patient_id"], "missing_deprivation_decile") in flagged
        elif r["rule"] == "age_out_of_range":
            assert (r["patient_id"], "age_out_of_range") in flagged
        else:
            assert r["patient_id"] in dups
    again = sorted(tuple(r) for r in quality.inject_defects(clean, seed=7)[1].collect())
    assert again == sorted(tuple(r) for r in rows)
