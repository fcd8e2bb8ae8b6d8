"""Comparing two versions of a table, and carrying changed trips into a stored report, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row

from tripmart import schemas
from tripmart.operators.comparison import differing_partitions, row_changes
from tripmart.plans import restatement, star
from tripmart.plans.maintenance import read_stored, write_fact

ROWS = "month string, id int, name string, size int"


def test_changes_are_found_by_partition_and_key(spark):
    old = spark.createDataFrame([("a", 1, "x", None), ("a", 2, "y", 2), ("b", 3, "z", 3), (None, None, "n", 4), ("c", 5, None, 1)], ROWS)
    new = spark.createDataFrame([("a", 2, "y", 2), ("a", 1, "x", None), ("b", 3, "z", 4), (None, 6, "n", 4), (None, None, "n", 4),
                                 ("d", 7, "w", 1)], ROWS)
    assert set(differing_partitions(old, new, "month", ["id", "name", "size"])) == {"b", None, "c", "d"}
    assert differing_partitions(old, old.repartition(3), "month", ["id", "name", "size"]) == []
    got = {r.id: (r.before, r.after) for r in row_changes(old, new, ["id"], ["name", "size"]).collect()}
    assert got == {3: (Row(name="z", size=3), Row(name="z", size=4)), 5: (Row(name=None, size=1), None),
                   6: (None, Row(name="n", size=4)), 7: (None, Row(name="w", size=1))}


def test_a_null_is_not_mistaken_for_a_moved_value(spark):
    old = spark.createDataFrame([("a", 1, None, 5)], "month string, id int, left int, right int")
    new = spark.createDataFrame([("a", 1, 5, None)], "month string, id int, left int, right int")
    assert differing_partitions(old, new, "month", ["id", "left", "right"]) == ["a"]


def trip(number: int, zone: str | None, day: dt.datetime, total: str | None, passengers: int | None = 1) -> tuple:
    values = {"trip_id": str(number), "vendor_id": number, "service_type": "Green", "pickup_location_id": 1, "pickup_zone": zone,
              "pickup_datetime": day, "total_amount": total and Decimal(total), "passenger_count": passengers}
    return tuple(values.get(f.name) for f in schemas.FACT_TRIPS.fields)


def test_a_report_takes_in_inserted_updated_and_deleted_trips(spark, scratch):
    may, june = dt.datetime(2020, 5, 1, 8), dt.datetime(2020, 6, 30, 23)
    old = [trip(1, "A", may, "5.5"), trip(2, "A", may, None, None), trip(3, None, may, "1"), trip(4, "B", june, "7"), trip(5, "C", june, "2")]
    new = [trip(1, "A", may, None), trip(2, "A", may, None, None), trip(3, "A", may, "1"), trip(5, "C", june, "2"), trip(6, "D", june, "3", 4)]
    before, after = (spark.createDataFrame(rows, schemas.FACT_TRIPS) for rows in (old, new))
    path = f"{scratch}/report"
    restatement.store_report(spark, before, path)
    changes = row_changes(before, after, star.TRIP_KEY, before.columns)
    listed = {(r.pickup_zone, r.change, r.old_trips, r.new_trips, r.old_total_amount, r.new_total_amount)
              for r in restatement.take_in_changes(spark, changes, path).collect()}
    assert listed == {("A", "update", 2, 3, Decimal("5.5"), Decimal(1)), ("Unknown Zone", "delete", 1, None, Decimal(1), None),
                      ("B", "delete", 1, None, Decimal(7), None), ("D", "insert", None, 1, None, Decimal(3))}
    rebuilt = star.monthly_zone_revenue(after)
    for _ in range(2):  # the same changes count once
        stored = restatement.revenue_report(spark.read.parquet(path)).select(rebuilt.columns)
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, rebuilt.collect()), key=str)
        assert restatement.take_in_changes(spark, changes, path).isEmpty()


def test_a_repair_by_day_builds_only_those_days_and_keeps_the_rest(spark, scratch):
    first, stray, other = dt.datetime(2020, 5, 1, 8), dt.datetime(2020, 5, 9, 23), dt.datetime(2020, 4, 2)
    old = [trip(1, "A", first, "5"), trip(2, "A", stray, "6"), trip(3, "A", None, "7"), trip(4, "B", other, "8")]
    # Wrong totals on days that are not named, made up for the test: they must be neither built nor compared.
    new = [trip(1, "A", first, "50"), trip(5, "A", stray, "9"), trip(3, "A", None, "7.5"), trip(4, "B", other, "80")]
    before, after = (spark.createDataFrame(rows, schemas.FACT_TRIPS) for rows in (old, new))
    fact, report = f"{scratch}/fact", f"{scratch}/report"
    write_fact(spark, before, fact)
    restatement.store_report(spark, before, report)
    days = restatement.pickup_days(after.where("trip_id in (3, 5)"))
    assert days == [stray.date(), None]
    listed = {(r.revenue_month, r.change, r.old_trips, r.new_trips, r.new_total_amount)
              for r in restatement.restate_revenue(spark, after, fact, report, days=days).collect()}
    assert listed == {(dt.date(2020, 5, 1), "update", 2, 2, Decimal(14)), (None, "update", 1, 1, Decimal("7.5"))}
    assert {(r.trip_id, r.total_amount) for r in read_stored(spark, fact).collect()} == {
        ("1", Decimal(5)), ("5", Decimal(9)), ("3", Decimal("7.5")), ("4", Decimal(8))}
    assert restatement.restate_revenue(spark, after, fact, report, days=days).isEmpty()
