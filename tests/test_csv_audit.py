"""Counting what a typed load of CSV files would lose, on small made-up files."""

from __future__ import annotations

import re

from pyspark.sql import types as T

from tripmart.plans.csv_audit import audit_csv_values

DECLARED = {"n": T.IntegerType(), "at": T.TimestampNTZType(), "x": T.DoubleType(), "t": T.StringType()}


def test_plain_and_odd_values_are_judged_alike_without_sorting_the_rows(spark, scratch):
    # Broken numbers and times, made up for the test.
    numbers = ["7", " 7 ", "7.0", "+7", "-0", "007", "7.5", "2147483648", "?", " ", ""]
    times = ["2020-02-29 10:00:00", "2021-02-29 10:00:00", "2020-01-01", "2020-01-01 00:00:5Z", "2020-1-01 00:00:00", " 2020-01-01 00:00:00",
             "2020-01-01 24:00:00", "2020-01-01 00:00:00", "2020-01-01T00:00:00", "", "0001-01-01 00:00:00"]
    reals = ["1", "1e3", "NaN", "-.5", "1,5", "x", "1,5", "", " ", "2", "3"]
    with open(f"{scratch}/a.csv", "w") as out:
        out.write("n,at,x,t\n" + "".join(f'{n},{at},"{x}",any\n' for n, at, x in zip(numbers, times, reals, strict=True)))
    with open(f"{scratch}/b.csv", "w") as out:
        out.write("t,n\n,1\nw,z\n")
    audit = audit_csv_values(spark, scratch, DECLARED)
    found = {(r.file_path[-5:], r.column_name): (r.rows, r.empty_values, r.bad_values, r.example_bad) for r in audit.collect()}
    assert found == {
        ("a.csv", "n"): (11, 2, 3, "2147483648"), ("a.csv", "at"): (11, 1, 7, " 2020-01-01 00:00:00"),
        ("a.csv", "x"): (11, 2, 3, "1,5"), ("a.csv", "t"): (11, 0, 0, None),
        ("b.csv", "t"): (2, 1, 0, None), ("b.csv", "n"): (2, 0, 1, "z")}
    plan = audit._jdf.queryExecution().sparkPlan().toString()
    scans = [re.findall(r"(\w*Aggregate)\(", part)[-1] for part in plan.split("FileScan csv")[:-1]]
    assert scans == ["HashAggregate", "HashAggregate"]
