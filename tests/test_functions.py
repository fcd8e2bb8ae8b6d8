"""Scalar expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.functions.codes import base_id, base_id_python, base_id_udf, parse_int_code, vendor_name
from tripmart.functions.keys import surrogate_key
from tripmart.functions.time import duration_hours, duration_minutes, hour_start, month_start
from tripmart.sources.tables import read_table


def test_base_id_cases(spark):
    rows = [("B02884",), ("B00003",), ("B04096",), ("B00007",), ("B00021",), (None,), ("Bx123",),
            ("B",), ("B02884 ",), ("b00010",)]
    df = spark.createDataFrame(rows, "b string")
    got = [r[0] for r in df.select(base_id("b")).collect()]
    assert got == ["s/b44", "a/003", "e/1000", "s/007", "s/015", None, None, None, None, "e/00a"]
    assert got == [base_id_python(r[0]) for r in rows]


def test_python_udf_agrees_with_native_on_every_base(spark, root):
    fhvhv = read_table(spark, root, "fhvhv_trips")
    diff = fhvhv.select(base_id("dispatching_base_num").alias("a"),
                        base_id_udf()("dispatching_base_num").alias("b")).where(~F.col("a").eqNullSafe(F.col("b")))
    assert diff.count() == 0


def test_parse_int_code(spark):
    rows = [("1",), ("1.0",), (" 2",), ("3 ",), ("",), ("?",), (None,), ("1.5",), ("99",), ("-1",),
            ("99999999999",), ("\t4\n",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(parse_int_code("c")).collect()]
    assert got == [1, 1, 2, 3, None, None, None, None, 99, -1, None, 4]


def test_vendor_name_has_no_default(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (5,), (None,)], "v int")
    got = [r[0] for r in df.select(vendor_name("v")).collect()]
    assert got == ["Creative Mobile Technologies", "VeriFone Inc.", "Unknown/Other", None, None]


def test_minute_boundaries_and_hours(spark):
    t = dt.datetime
    rows = [(t(2020, 1, 1, 10, 0, 59), t(2020, 1, 1, 10, 1, 1)),
            (t(2020, 1, 1, 10, 1, 1), t(2020, 1, 1, 10, 0, 59)),
            (t(2020, 11, 1, 0, 30), t(2020, 11, 1, 3, 30)),
            (t(2020, 1, 1), None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(duration_minutes("a", "b"), duration_hours("a", "b")).collect()
    assert [tuple(r) for r in got] == [(1, 2 / 3600), (-1, -2 / 3600), (180, 3.0), (None, None)]


def test_hour_and_month_buckets_are_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2020, 3, 8, 2, 30, 15),)], "a timestamp_ntz")
        row = df.select(hour_start("a"), month_start("a")).first()
        assert row[0] == dt.datetime(2020, 3, 8, 2, 0) and row[1] == dt.date(2020, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_surrogate_key_separates_nulls(spark):
    rows = [(1, None, "x"), (None, 1, "x"), (1, 1, None), (1, 1, "x"), (1, 1, "x")]
    df = spark.createDataFrame(rows, "a int, b int, c string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b", "c")).collect()]
    assert len(set(keys)) == 4 and keys[3] == keys[4]
    assert all(len(k) == 32 and all(ch in "0123456789abcdef" for ch in k) for k in keys)


def test_safe_cast_and_source_file_tag(spark, root):
    from tripmart.functions.codes import safe_cast
    from tripmart.sources.files import with_source_file
    got = [r[0] for r in spark.createDataFrame([("7",), ("x",), (None,)], "s string").select(safe_cast("s", "int")).collect()]
    assert got == [7, None, None]
    tagged = with_source_file(spark.read.parquet(f"{root}/fhvhv_trips.parquet"), "loaded_from")
    names = {r[0] for r in tagged.select("loaded_from").distinct().collect()}
    assert names == {"fhvhv_trips.parquet"}


def test_a_base_number_with_a_trailing_newline_has_no_id(spark):
    assert spark.createDataFrame([("B02884\n",)], "b string").select(base_id("b")).first()[0] is None
