"""Laws of the incremental table updates, on small rows built here and on the landed trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from tripmart.plans import interval
from tripmart.workspace import new_folder


def _sorted(df):
    return sorted(rows_of_spark(df), key=repr)


def test_window_replace_is_idempotent_and_empty_batch_clears(spark, root):
    payments = interval.load_payment_seed(spark, root)
    landed = interval.read_monthly_files(spark, root, ("yellow", "green"), dt.date(2019, 1, 1), dt.date(2019, 4, 1))
    path = new_folder(spark, "staged_test")
    start, end = dt.datetime(2019, 1, 1), dt.datetime(2019, 4, 1)
    first = _sorted(interval.stage_window(spark, landed, payments, path, start, end))
    again = _sorted(interval.stage_window(spark, landed, payments, path, start, end))
    assert first == again
    feb = (dt.datetime(2019, 2, 1), dt.datetime(2019, 3, 1))
    cleared = interval.stage_window(spark, landed.limit(0), payments, path, *feb)
    ts = F.col("pickup_datetime")
    assert cleared.where((ts >= F.lit(feb[0])) & (ts < F.lit(feb[1]))).count() == 0
    assert cleared.count() == sum(1 for r in first if not (feb[0] <= r[1] < feb[1]))


def _files_by_partition(path: str) -> dict[str, set[str]]:
    import os
    local = path.replace("file:", "")
    out = {}
    for part in sorted(os.listdir(local)):
        if "=" in part:
            out[part] = {f for f in os.listdir(os.path.join(local, part)) if f.endswith(".parquet")}
    return out


def test_window_replace_rewrites_only_touched_months(spark, root):
    payments = interval.load_payment_seed(spark, root)
    landed = interval.read_monthly_files(spark, root, ("green",), dt.date(2019, 1, 1), dt.date(2019, 7, 1))
    path = new_folder(spark, "staged_test")
    interval.stage_window(spark, landed, payments, path, dt.datetime(2019, 1, 1), dt.datetime(2019, 7, 1))
    before = _files_by_partition(path)
    interval.stage_window(spark, landed, payments, path, dt.datetime(2019, 3, 5), dt.datetime(2019, 3, 20))
    after = _files_by_partition(path)
    march = "pickup_month=2019-03-01"
    assert set(before) == set(after) and march in before
    assert all(before[p] == after[p] for p in before if p != march)
    assert before[march] != after[march]


def test_first_load_without_rows_leaves_a_readable_table(spark):
    from tripmart.functions.time import month_start
    from tripmart.plans.maintenance import merge_new_rows
    path = new_folder(spark, "merge_empty_first")
    empty = spark.createDataFrame([], "hour timestamp_ntz, zone int, amount double")
    merge_new_rows(spark, path, "m", empty, ["hour", "zone"], month_start("hour"))
    assert spark.read.parquet(path).count() == 0
    rows = spark.createDataFrame([(dt.datetime(2020, 1, 1, 5), 1, 2.5)], "hour timestamp_ntz, zone int, amount double")
    merge_new_rows(spark, path, "m", rows, ["hour", "zone"], month_start("hour"))
    merge_new_rows(spark, path, "m", rows, ["hour", "zone"], month_start("hour"))
    assert _sorted(spark.read.parquet(path).select("hour", "zone", "amount")) == [(dt.datetime(2020, 1, 1, 5), 1, 2.5)]
