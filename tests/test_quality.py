"""Checks give exact failure counts on planted faults."""

from __future__ import annotations

import pytest

from tripmart.operators.quality import Check, DataTestFailure, raise_on_failure, run_checks


def test_planted_faults(spark):
    rows = [(1, "a", 5.0, "Green"), (1, "a", -1.0, "Yellow"), (2, None, 0.0, "green"), (None, "b", None, None),
            (3, "c", -2.0, "Green"), (3, "c", 1.0, "Green")]
    df = spark.createDataFrame(rows, "k int, s string, v double, t string")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    checks = [
        Check("t", "not_null", ("k",)),
        Check("t", "unique", ("k",)),
        Check("t", "unique_combination", ("k", "s")),
        Check("t", "accepted_values", ("t",), values=("Green", "Yellow")),
        Check("t", "non_negative", ("v",)),
        Check("t", "positive", ("v",)),
        Check("t", "relationships", ("k",), parent=parent, parent_key="id"),
        Check("t", "no_duplicates", ("k", "s")),
        Check("t", "row_count_above", ("*",), threshold=6, label="*"),
    ]
    report = run_checks(spark, {"t": df}, checks).collect()
    failures = {(r["test"], r["column_name"]): r["failures"] for r in report}
    assert failures == {
        ("not_null", "k"): 1, ("unique", "k"): 2, ("unique_combination", "k,s"): 2,
        ("accepted_values", "t"): 1, ("non_negative", "v"): 2, ("positive", "v"): 3,
        ("relationships", "k"): 2, ("no_duplicates", "k,s"): 2, ("row_count_above", "*"): 1,
    }
    assert [r["status"] for r in report].count("pass") == 0


def test_no_duplicates_counts_null_members(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), (1, None)], "a int, b int")
    report = run_checks(spark, {"t": df}, [Check("t", "no_duplicates", ("a", "b"))]).first()
    assert report["failures"] == 1


def test_failing_suite_raises_after_report(spark):
    df = spark.createDataFrame([(None,), (1,)], "k int")
    report = run_checks(spark, {"t": df}, [Check("t", "not_null", ("k",)), Check("t", "unique", ("k",))])
    with pytest.raises(DataTestFailure) as err:
        raise_on_failure(report)
    assert len(err.value.failed) == 1


@pytest.mark.parametrize("suite", ["interval", "staging", "mart"])
def test_a_failing_declared_check_ends_the_run_after_the_report(spark, small_root, monkeypatch, suite):
    from tripmart.operators.quality import Check, DataTestFailure
    from tripmart.plans import interval, star_tests

    # A check made up to fail: no trip has this service type.
    never = lambda model: Check(model, "accepted_values", ("service_type",), values=("Neither",))
    if suite == "interval":
        found = interval.landed_checks
        wrong = Check("landed_trips", "accepted_values", ("taxi_type",), values=("neither",))
        monkeypatch.setattr(interval, "landed_checks", lambda *a: (lambda t, c: (t, [*c, wrong]))(*found(*a)))
        run = lambda: interval.interval_checks_job(spark, small_root)
    elif suite == "staging":
        monkeypatch.setattr(star_tests, "staging_checks", lambda: [never("trips_enriched")])
        run = lambda: star_tests.star_staging_tests_job(spark, small_root)
    else:
        monkeypatch.setattr(star_tests, "mart_checks", lambda zones: [never("fct_trips")])
        assert star_tests.star_mart_tests_job(spark, small_root).first()["status"] == "fail"
        run = lambda: star_tests.star_mart_tests_job(spark, small_root, enforce=True)
    with pytest.raises(DataTestFailure):
        run()
