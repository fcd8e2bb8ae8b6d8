"""Properties of the pipelines: month-by-month loads equal a full rebuild; appends repeat on rerun."""

from __future__ import annotations

import datetime as dt

from oracle import rows_of_spark
from tripmart.plans import interval
from tripmart.sources.files import parquet_multi_scan
from tripmart.sources.tables import table_path
from tripmart.workspace import new_folder


def _sorted(df):
    return sorted(rows_of_spark(df), key=repr)


def test_month_by_month_equals_one_window(spark, root):
    start, end = dt.date(2019, 1, 1), dt.date(2019, 5, 1)
    payments = interval.load_payment_seed(spark, root)
    landed = interval.read_monthly_files(spark, root, ("yellow", "green"), start, end)
    whole_staged, whole_report = new_folder(spark, "staged"), new_folder(spark, "report")
    staged = interval.stage_window(spark, landed, payments, whole_staged, dt.datetime(2019, 1, 1), dt.datetime(2019, 5, 1))
    report = interval.report_window(spark, staged, whole_report, start, end)
    step_staged, step_report = new_folder(spark, "staged"), new_folder(spark, "report")
    for month in interval.months_overlapping(start, end):
        nxt = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
        s = interval.stage_window(spark, landed, payments, step_staged, dt.datetime.combine(month, dt.time()),
                                  dt.datetime.combine(nxt, dt.time()))
        r = interval.report_window(spark, s, step_report, month, nxt)
    assert _sorted(s.drop(interval.PICKUP_MONTH)) == _sorted(staged.drop(interval.PICKUP_MONTH))
    assert _sorted(r.drop(interval.REPORT_MONTH)) == _sorted(report.drop(interval.REPORT_MONTH))


def test_rerun_of_landing_appends_again_but_backfill_does_not(spark, root):
    path = new_folder(spark, "landed")
    window = (dt.date(2019, 2, 1), dt.date(2019, 3, 1))
    once = interval.monthly_trip_ingest(spark, root, path, ("green",), *window).count()
    twice = interval.monthly_trip_ingest(spark, root, path, ("green",), *window).count()
    assert twice == 2 * once
    paths = [new_folder(spark, k) for k in ("landed", "staged", "report")]
    first = _sorted(interval.trips_backfill(spark, root, *paths, ("green",), *window))
    again = _sorted(interval.trips_backfill(spark, root, *paths, ("green",), *window))
    assert first == again
    assert spark.read.parquet(paths[0]).count() == once


def test_multi_scan_reads_paths_as_one_table(spark, root):
    both = parquet_multi_scan(spark, table_path(root, "green_trips"), table_path(root, "green_trips"))
    assert both.count() == 2 * spark.read.parquet(table_path(root, "green_trips")).count()


def test_day_partitions_hold_the_same_rows_as_month_partitions(spark, root):
    start, end = dt.datetime(2019, 2, 1), dt.datetime(2019, 4, 1)
    payments = interval.load_payment_seed(spark, root)
    landed = interval.read_monthly_files(spark, root, ("green",), start.date(), end.date())
    out = {}
    for unit in ("month", "day"):
        path = new_folder(spark, "staged")
        interval.stage_window(spark, landed, payments, path, start, end, unit=unit)
        # An empty batch for one day clears exactly that day, whatever the partition unit.
        staged = interval.stage_window(spark, landed.limit(0), payments, path, dt.datetime(2019, 3, 10),
                                       dt.datetime(2019, 3, 11), unit=unit)
        report = interval.report_window(spark, staged, new_folder(spark, "report"), start.date(), end.date(), unit=unit)
        out[unit] = (_sorted(staged.drop(interval.STAGED_PARTITIONS[unit])),
                     _sorted(report.drop(interval.REPORT_PARTITIONS[unit])))
    assert out["month"] == out["day"]
    assert not any(r[1].date() == dt.date(2019, 3, 10) for r in out["day"][0])
