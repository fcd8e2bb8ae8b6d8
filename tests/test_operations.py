"""Trips under way, demand forecasts and the book catalogue on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.plans import operations


def test_peaks_at_midnight_and_between_trips_that_meet(spark):
    trips = spark.createDataFrame([
        ("Green", "2020-01-01 23:00:00", "2020-01-02 01:00:00"),   # over midnight
        ("Green", "2020-01-02 01:00:00", "2020-01-02 02:00:00"),   # starts as the first ends
        ("Green", "2020-01-02 05:00:00", "2020-01-02 05:00:00"),   # no length
        ("Green", "2020-01-02 05:00:00", "2020-01-03 05:00:01"),   # a meter left running
        ("Green", "2020-01-04 10:00:00", "2020-01-05 00:00:00"),   # ends at midnight
        ("Green", "2020-01-04 11:00:00", "2020-01-04 12:00:00"),
        ("Green", "2020-01-04 13:00:00", None),
    ], "service_type string, a string, b string").select(
        "service_type", F.col("a").cast("timestamp_ntz").alias("pickup_datetime"), F.col("b").cast("timestamp_ntz").alias("dropoff_datetime"))
    got = {r.day.day: (r.peak_trips, r.peak_at) for r in operations.peak_trips_under_way(trips).collect()}
    assert got == {1: (1, dt.datetime(2020, 1, 1, 23)), 2: (1, dt.datetime(2020, 1, 2)), 4: (2, dt.datetime(2020, 1, 4, 11))}
    assert {r.day.day for r in operations.peak_trips_under_way(trips, 25).collect()} == {1, 2, 3, 4}


def test_forecast_beats_last_week_and_reads_no_later_day(spark, root):
    first = dt.date(2020, 12, 1)
    rows = operations.zone_demand_forecast_job(spark, root, first).toPandas()
    assert len(rows) == 28 * rows.location_id.nunique() and rows.predicted_trips.min() >= 0
    demand = operations.zones.daily_zone_demand_job(spark, root)
    week = demand.where(F.col("day").between(F.lit(first - dt.timedelta(7)), F.lit(first - dt.timedelta(1)))).toPandas()
    last = {(r.location_id, r.day.weekday()): r.trips for r in week.itertuples()}
    repeated = [last[r.location_id, r.day.weekday()] for r in rows.itertuples()]
    assert ((rows.predicted_trips - rows.trips) ** 2).mean() ** 0.5 <= 0.85 * ((rows.trips - repeated) ** 2).mean() ** 0.5
    assert 0.5 * rows.trips.sum() <= rows.predicted_trips.sum() <= 2 * rows.trips.sum()
    changed = demand.withColumn("trips", F.when(F.col("day") < first, F.col("trips")).otherwise(10_000))
    again = operations.forecast_demand(changed, first).toPandas()
    assert again.predicted_trips.sum() == rows.predicted_trips.sum()
