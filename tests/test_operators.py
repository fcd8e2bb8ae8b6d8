"""Generic operators on small rows built here: unions, joins, checks, manifests, mixed-type files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oracle import rows_of_spark
from tripmart.operators.joins import bounded_broadcast, full_outer_align, lookup_join
from tripmart.operators.quality import check_scalar
from tripmart.operators.unions import common_columns, conform, union_by_name, union_common, union_with_defaults
from tripmart.plans.interval import month_file_names
from tripmart.sources.files import parquet_scan_conformed


def _sorted(df):
    return sorted(rows_of_spark(df), key=repr)


def test_unions(spark):
    a = spark.createDataFrame([(1, "x", 1.0)], "k int, s string, v double")
    b = spark.createDataFrame([("y", 2)], "s string, k int")
    assert common_columns(a, b) == ["k", "s"]
    assert _sorted(union_common({"a": a, "b": b})) == [(1, "x", "a"), (2, "y", "b")]
    assert _sorted(union_with_defaults([a, b], {"v": (0.0, T.DoubleType())})) == [(1, "x", 1.0), (2, "y", 0.0)]
    assert _sorted(union_by_name([a, b])) == sorted([(1, "x", 1.0), (2, "y", None)], key=repr)
    typed = conform(b, T.StructType([T.StructField("k", T.LongType()), T.StructField("z", T.StringType())]))
    assert typed.schema.simpleString() == "struct<k:bigint,z:string>" and _sorted(typed) == [(2, None)]


def test_joins(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, f string")
    dim = spark.createDataFrame([(1, "one"), (3, "three")], "id int, name string")
    assert _sorted(lookup_join(facts, dim, "k", "id", "inner")) == [(1, "a", "one")]
    assert len(lookup_join(facts, dim, "k", "id", "left").collect()) == 3
    left = spark.createDataFrame([(1, 10), (None, 11)], "k int, a int")
    right = spark.createDataFrame([(1, 20), (2, 21), (None, 22)], "k int, b int")
    assert _sorted(full_outer_align(left, right, ["k"])) == sorted(
        [(1, 10, 20), (None, 11, None), (2, None, 21), (None, None, 22)], key=repr)


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(5)
    big = spark.range(100)
    joined_small = spark.range(1000).join(bounded_broadcast(small, max_rows=10), "id")
    joined_big = spark.range(1000).join(bounded_broadcast(big, max_rows=10), "id")
    assert "ResolvedHint" in joined_small._jdf.queryExecution().analyzed().toString() or \
        "BroadcastHashJoin" in joined_small._jdf.queryExecution().executedPlan().toString()
    assert "ResolvedHint" not in joined_big._jdf.queryExecution().analyzed().toString()
    assert joined_small.count() == 5 and joined_big.count() == 100


def test_check_scalar(spark):
    spark.createDataFrame([(1,), (2,)], "n int").createOrReplaceTempView("check_scalar_rows")
    assert check_scalar(spark, "SELECT count(*) > 1 FROM check_scalar_rows", 1)
    assert not check_scalar(spark, "SELECT count(*) FROM check_scalar_rows", 3)


def test_month_file_manifest(spark):
    manifest = month_file_names(spark, ["yellow", "green"], dt.date(2019, 11, 15), dt.date(2020, 2, 1))
    names = sorted(r["file_name"] for r in manifest.collect())
    assert names == sorted(f"{s}_tripdata_{m}.csv" for s in ("yellow", "green")
                           for m in ("2019-11", "2019-12", "2020-01"))


def test_files_with_conflicting_types_read_as_one_table(spark, scratch):
    folder = os.path.join(scratch, "months")
    os.makedirs(folder)
    # Made-up monthly files for the test: the same column stored as integer in one and as double in the other.
    pq.write_table(pa.table({"VendorID": pa.array([1, 2], pa.int64()), "fare": pa.array([1.5, 2.0])}),
                   os.path.join(folder, "m1.parquet"))
    pq.write_table(pa.table({"VendorID": pa.array([2.0, None], pa.float64())}), os.path.join(folder, "m2.parquet"))
    schema = T.StructType([T.StructField("VendorID", T.IntegerType()), T.StructField("fare", T.DoubleType())])
    out = parquet_scan_conformed(spark, folder, schema)
    assert out.schema == schema
    assert _sorted(out) == sorted([(1, 1.5), (2, 2.0), (2, None), (None, None)], key=repr)
    assert out.where(F.col("VendorID").isNull()).count() == 1


def test_union_reads_text_codes_as_numbers(spark):
    green = spark.createDataFrame([("1.0",), (" 2",), ("?",), (None,)], "payment_type string")
    yellow = spark.createDataFrame([(3,)], "payment_type long")
    rows = union_common({"green": green, "yellow": yellow}).collect()
    assert sorted((r.payment_type for r in rows), key=str) == [1, 2, 3, None, None]
