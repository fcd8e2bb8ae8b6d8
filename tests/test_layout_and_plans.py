"""File layouts and physical plans: even files, size profiles, pruning, broadcasts, no Python in models."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tripmart.plans import interval, layout, star
from tripmart.sources.tables import read_table
from tripmart.workspace import new_folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_even_files_and_size_profile(spark, root):
    fhvhv = read_table(spark, root, "fhvhv_trips")
    folder = new_folder(spark, "even")
    back = layout.even_file_rewrite(spark, fhvhv, folder, 24)
    assert back.count() == fhvhv.count()
    assert back.exceptAll(fhvhv).count() == 0 and fhvhv.exceptAll(back).count() == 0
    per_file = back.groupBy(F.input_file_name()).count().collect()
    assert len(per_file) == 24
    expected = fhvhv.count() / 24
    assert all(abs(r["count"] - expected) <= max(1, 0.05 * expected) for r in per_file)
    with pytest.raises(AnalysisException):
        layout.even_file_rewrite(spark, fhvhv, folder, 24)
    sizes = layout.file_size_profile(spark, folder).collect()
    assert len(sizes) == 24
    assert all(r["file_name"].endswith(".parquet") and not r["file_name"].startswith(("_", ".")) for r in sizes)
    mean = sum(r["size_mib"] for r in sizes) / 24
    assert all(abs(r["mean_mib"] - mean) < 1e-12 for r in sizes)
    local = folder.replace("file:", "")
    if os.path.isdir(local):
        on_disk = {f: os.path.getsize(os.path.join(local, f)) for f in os.listdir(local) if f.endswith(".parquet")}
        assert {r["file_name"]: r["size_bytes"] for r in sizes} == on_disk


def test_partitioned_copy_reads_only_touched_days(spark, root):
    yellow = read_table(spark, root, "yellow_trips")
    path = new_folder(spark, "by_day")
    layout.write_dropoff_partitioned(yellow, path)
    copy = spark.read.parquet(path)
    assert copy.drop(layout.DROPOFF_DATE).exceptAll(yellow).count() == 0
    assert copy.count() == yellow.count()
    lo, hi = dt.datetime(2020, 3, 1), dt.datetime(2020, 3, 15)
    part = layout.vendors_with_dropoffs(copy, lo, hi, partitioned=True)
    plain = layout.vendors_with_dropoffs(yellow, lo, hi)
    assert sorted(part.collect(), key=repr) == sorted(plain.collect(), key=repr)
    plan = plan_text(part)
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan and "2020-03-15" in plan


def test_fact_plan_broadcasts_lookups_and_prunes_columns(spark, root):
    fact = star.build_fact(spark, root)
    plan = plan_text(fact)
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    report = star.monthly_zone_revenue(fact)
    text = plan_text(report)
    assert "ReadSchema: struct<VendorID:int,lpep_pickup_datetime" in text
    assert "filename" not in text.split("ReadSchema")[1].split("\n")[0]


def test_monthly_file_selection_reaches_the_scan(spark, root):
    rows = interval.read_monthly_files(spark, root, ("yellow",), dt.date(2019, 3, 1), dt.date(2019, 5, 1))
    plan = plan_text(rows)
    assert "PushedFilters: [In(filename, [yellow_tripdata_2019-03.csv,yellow_tripdata_2019-04.csv])]" in plan


def test_unknown_service_and_empty_window(spark, root):
    assert interval.read_monthly_files(spark, root, ("purple",)).count() == 0
    assert len(interval.read_monthly_files(spark, root, ("purple",)).columns) == 20
    none = interval.read_monthly_files(spark, root, ("yellow",), dt.date(1999, 1, 1), dt.date(1999, 2, 1))
    assert none.count() == 0


def test_dedup_ignores_input_order(spark, root):
    green = read_table(spark, root, "green_trips")
    yellow = read_table(spark, root, "yellow_trips")
    payments = read_table(spark, root, "payment_type_lookup")
    a = star.trips_enriched(star.trips_unioned(star.stg_green(green), star.stg_yellow(yellow)), payments)
    shuffled_g = green.orderBy(F.rand(3))
    shuffled_y = yellow.repartition(5).orderBy(F.desc("fare_amount"))
    b = star.trips_enriched(star.trips_unioned(star.stg_green(shuffled_g), star.stg_yellow(shuffled_y)), payments)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedup_cuts_hot_keys_before_the_shuffle(spark, root):
    plan = plan_text(star.build_enriched(spark, root))
    assert "WindowGroupLimit" in plan


def test_daily_report_reads_only_the_window_months(spark, root):
    payments = interval.load_payment_seed(spark, root)
    landed = interval.read_monthly_files(spark, root, ("green",), dt.date(2019, 1, 1), dt.date(2019, 7, 1))
    path = new_folder(spark, "staged")
    staged = interval.stage_window(spark, landed, payments, path, dt.datetime(2019, 1, 1), dt.datetime(2019, 7, 1))
    report = interval.daily_trips_report(staged, dt.date(2019, 3, 10), dt.date(2019, 3, 11))
    plan = plan_text(report)
    assert "PartitionFilters: [isnotnull(pickup_month" in plan and "2019-03-01" in plan
