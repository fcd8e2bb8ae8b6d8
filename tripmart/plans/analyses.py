"""Ad-hoc analyses over the trip tables and the monthly zone revenue report.

Constants of the original questions are parameters with those defaults.
Where a question asks for "the row with the largest value", the maximum is
computed by an aggregate and joined back on equality (a one-row broadcast),
so every row sharing the maximum is returned and no global window funnels
the table through one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.codes import base_id
from tripmart.functions.time import duration_seconds, hour_start, month_start
from tripmart.operators.joins import lookup_join
from tripmart.plans import star
from tripmart.session import job
from tripmart.sources.tables import read_table


def _ts(v) -> F.Column:
    return F.lit(v).cast("timestamp_ntz")


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals its maximum (NULLs ignored)."""
    top = df.agg(F.max(col).alias("__max"))
    return df.join(F.broadcast(top), F.col(col) == F.col("__max"), "inner").drop("__max")


def rank_desc(df: DataFrame, col: str, nulls_last: bool = True) -> F.Column:
    """``1 + number of rows with a strictly larger col`` over a small, bounded table."""
    order = F.col(col).desc_nulls_last() if nulls_last else F.col(col).desc()
    return F.rank().over(Window.orderBy(order)).cast("int")


def short_trip_count(green: DataFrame, start=dt.datetime(2019, 11, 1), end=dt.datetime(2019, 12, 1),
                     miles: float = 1.0) -> DataFrame:
    """Trips picked up at or after ``start``, dropped off before ``end``, of at most ``miles``."""
    cond = ((F.col("lpep_pickup_datetime") >= _ts(start)) & (F.col("lpep_dropoff_datetime") < _ts(end))
            & (F.col("trip_distance") <= miles))
    return green.where(cond).agg(F.count(F.lit(1)).alias("trips"))


def longest_distance_day(green: DataFrame, cap: float = 100.0) -> DataFrame:
    """Pickup dates of the longest green trip(s) shorter than ``cap`` miles."""
    below = green.where(F.col("trip_distance") < cap).select(
        F.to_date("lpep_pickup_datetime").alias("pickup_date"), "trip_distance")
    return rows_at_max(below, "trip_distance").distinct()


def top_pickup_zone_for_day(green: DataFrame, zones: DataFrame, day=dt.date(2019, 11, 18)) -> DataFrame:
    """Zone names ranked by one day's total amount of green pickups."""
    on_day = green.where((F.col("lpep_pickup_datetime") >= _ts(dt.datetime.combine(day, dt.time())))
                         & (F.col("lpep_pickup_datetime") < _ts(dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1))))
    joined = lookup_join(on_day, zones.select("locationid", "zone"), F.col("PULocationID"), "locationid", "inner")
    totals = joined.groupBy("zone").agg(F.sum("total_amount").alias("total_amount"))
    return totals.withColumn("rank", rank_desc(totals, "total_amount"))


def largest_tip_dropoff_zone(green: DataFrame, zones: DataFrame, pickup_id: int = 74,
                             start=dt.datetime(2019, 11, 1), end=dt.datetime(2019, 12, 1)) -> DataFrame:
    """Drop-off zones ranked by the largest single tip from one pickup zone in a window."""
    trips = green.where((F.col("PULocationID") == pickup_id)
                        & (F.col("lpep_pickup_datetime") >= _ts(start))
                        & (F.col("lpep_pickup_datetime") < _ts(end)))
    tips = trips.groupBy(F.col("DOLocationID").cast("int").alias("dropoff_location_id")).agg(
        F.max("tip_amount").alias("max_tip"))
    named = lookup_join(tips, zones.select("locationid", F.col("zone").alias("dropoff_zone")),
                        F.col("dropoff_location_id"), "locationid", "inner")
    named = named.select("dropoff_location_id", "dropoff_zone", "max_tip")
    return named.withColumn("rank", rank_desc(named, "max_tip"))


def rows_by_file_range(table: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows whose source file name lies in ``[lo, hi)`` as binary text."""
    name = F.col("filename")
    return table.where((name >= lo) & (name < hi)).agg(F.count(F.lit(1)).alias("rows"))


def zero_fare_count(yellow: DataFrame) -> DataFrame:
    """Trips with a fare of exactly zero (negative zero included)."""
    return yellow.where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("trips"))


def trips_on_day(yellow: DataFrame, day=dt.date(2020, 11, 15)) -> DataFrame:
    start = dt.datetime.combine(day, dt.time())
    ts = F.col("tpep_pickup_datetime")
    on_day = yellow.where((ts >= _ts(start)) & (ts < _ts(start + dt.timedelta(days=1))))
    return on_day.agg(F.count(F.lit(1)).alias("trips"))


def longest_duration_trip(yellow: DataFrame) -> DataFrame:
    """Every trip sharing the longest duration in hours (wall-clock, zone-less)."""
    hours = yellow.select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime",
        (duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime") / F.lit(3600.0)).alias("trip_hours"))
    return rows_at_max(hours, "trip_hours")


def least_frequent_pickup_zones(yellow: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zone names with the fewest pickups (ties broken by name)."""
    joined = lookup_join(yellow.select("PULocationID"), zones.select("locationid", "zone"),
                         F.col("PULocationID"), "locationid", "inner")
    counts = joined.groupBy("zone").agg(F.count(F.lit(1)).alias("trips"))
    return counts.orderBy(F.col("trips").asc(), F.col("zone").asc()).limit(k)


def top_zone_for_year(report: DataFrame, service: str = "Green", year: int = 2020) -> DataFrame:
    """Zones ranked by one service's revenue in one year, from the monthly report."""
    rows = report.where((F.col("service_type") == service)
                        & (F.col("revenue_month") >= F.lit(dt.date(year, 1, 1)))
                        & (F.col("revenue_month") < F.lit(dt.date(year + 1, 1, 1))))
    totals = rows.groupBy("pickup_zone").agg(
        F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("revenue"))
    return totals.withColumn("rank", rank_desc(totals, "revenue"))


def trips_in_month(report: DataFrame, service: str = "Green", month=dt.date(2019, 10, 1)) -> DataFrame:
    rows = report.where((F.col("service_type") == service) & (F.col("revenue_month") == F.lit(month)))
    return rows.agg(F.sum("total_monthly_trips").cast("bigint").alias("trips"))


def fhvhv_base_ids(fhvhv: DataFrame) -> DataFrame:
    return fhvhv.select(base_id("dispatching_base_num").alias("base_id"), "pickup_datetime",
                        "dropoff_datetime", "PULocationID", "DOLocationID")


def fhvhv_license_trips(fhvhv: DataFrame, licence: str = "HV0107") -> DataFrame:
    return fhvhv.where(F.col("hvfhs_license_num") == licence).select(
        F.to_date("pickup_datetime").alias("pickup_date"), F.to_date("dropoff_datetime").alias("dropoff_date"),
        "PULocationID", "DOLocationID")


def hourly_license_trips(fhvhv: DataFrame) -> DataFrame:
    """High-volume trips per licence and pickup hour (the hour zone-less, as recorded).

    One licence carries most of the trips; the count aggregates partially in
    each map task, so the hot licence ships one row per hour per task rather
    than one per trip. Rows without a licence or pickup time form their own group.
    """
    return fhvhv.groupBy("hvfhs_license_num", hour_start("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))


def monthly_base_trips(fhv_staged: DataFrame) -> DataFrame:
    """Staged for-hire trips per dispatching base (text as landed) and pickup month.

    Bases are skewed; the count aggregates partially on the map side, so a
    base holding a third of the trips still moves one row per map task.
    """
    return fhv_staged.groupBy("dispatch_num", month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"))


def source_freshness(sources: dict[str, tuple[DataFrame, str]], now: dt.datetime,
                     warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age of the newest loaded-at value per source: pass, warn or error."""
    parts = []
    for name, (df, col) in sources.items():
        parts.append(df.agg(F.max(col).alias("max_loaded_at")).select(F.lit(name).alias("source"), "max_loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), _ts(now)) / F.lit(3600.0)
    out = out.withColumn("age_hours", age)
    status = (F.when(F.col("age_hours").isNull(), "error").when(F.col("age_hours") > error_hours, "error")
              .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass"))
    return out.withColumn("status", status)


def approx_distinct_pickup_zones(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct pickup location ids per service and month."""
    grouped = trips.groupBy("service_type", month_start("pickup_datetime").alias("month"))
    return grouped.agg(F.approx_count_distinct("PULocationID", rsd).cast("bigint").alias("distinct_zones"))


def trip_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th-percentile duration (minutes) per service and month.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so it
    aggregates partially before the shuffle; the returned values are observed
    durations whose rank is within ``1/accuracy`` of the target.
    """
    rows = trips.where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
    rows = rows.withColumn("duration_minutes",
                           duration_seconds("pickup_datetime", "dropoff_datetime") / F.lit(60.0))
    grouped = rows.groupBy("service_type", month_start("pickup_datetime").alias("month"))
    q = F.percentile_approx("duration_minutes", [0.5, 0.95], accuracy)
    out = grouped.agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return out.select("service_type", "month", "trips", F.col("q")[0].alias("p50_minutes"),
                      F.col("q")[1].alias("p95_minutes"))


# ----------------------------------------------------------------- jobs ----

@job
def short_trip_count_job(spark: SparkSession, root: str) -> DataFrame:
    """One month's green trips of at most a given distance."""
    return short_trip_count(read_table(spark, root, "green_trips"))


@job
def longest_distance_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Pickup day of the longest green trip below a distance cap."""
    return longest_distance_day(read_table(spark, root, "green_trips"))


@job
def top_pickup_zone_for_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Zone names ranked by one day's total amount of green pickups."""
    return top_pickup_zone_for_day(read_table(spark, root, "green_trips"), read_table(spark, root, "taxi_zones"))


@job
def largest_tip_dropoff_zone_job(spark: SparkSession, root: str) -> DataFrame:
    """Drop-off zones ranked by the largest tip from one pickup zone in a month."""
    return largest_tip_dropoff_zone(read_table(spark, root, "green_trips"), read_table(spark, root, "taxi_zones"))


@job
def rows_by_file_range_job(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Rows loaded from one year's files of each service, chosen by file name."""
    parts = []
    for service in ("yellow", "green"):
        lo, hi = f"{service}_tripdata_{year}-01.csv", f"{service}_tripdata_{year + 1}-01.csv"
        counted = rows_by_file_range(read_table(spark, root, f"{service}_trips"), lo, hi)
        parts.append(counted.select(F.lit(service).alias("service"), "rows"))
    return parts[0].unionByName(parts[1])


@job
def zero_fare_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with a fare of exactly zero."""
    return zero_fare_count(read_table(spark, root, "yellow_trips"))


@job
def trips_on_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Yellow pickups on one calendar day."""
    return trips_on_day(read_table(spark, root, "yellow_trips"))


@job
def longest_duration_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """The yellow trips with the longest duration in hours."""
    return longest_duration_trip(read_table(spark, root, "yellow_trips"))


@job
def least_frequent_pickup_zones_job(spark: SparkSession, root: str) -> DataFrame:
    """The zone names with the fewest yellow pickups."""
    return least_frequent_pickup_zones(read_table(spark, root, "yellow_trips"), read_table(spark, root, "taxi_zones"))


@job
def top_zone_for_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Zones ranked by one service's revenue in one year, from the monthly report."""
    return top_zone_for_year(star.monthly_zone_revenue(star.build_fact(spark, root)))


@job
def trips_in_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Total trips of one service in one month, from the monthly report."""
    return trips_in_month(star.monthly_zone_revenue(star.build_fact(spark, root)))


@job
def fhvhv_base_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Coded short base id of every high-volume trip."""
    return fhvhv_base_ids(read_table(spark, root, "fhvhv_trips"))


@job
def fhvhv_base_ids_udf_job(spark: SparkSession, root: str) -> DataFrame:
    """The coded base ids through the Arrow-batched Python UDF (must equal the native expression)."""
    from tripmart.functions.codes import base_id_udf
    fhvhv = read_table(spark, root, "fhvhv_trips")
    return fhvhv.select(base_id_udf()("dispatching_base_num").alias("base_id"), "pickup_datetime",
                        "dropoff_datetime", "PULocationID", "DOLocationID")


def partition_row_counts(df: DataFrame) -> DataFrame:
    """Rows per physical partition, to show how evenly a layout spreads the data."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


@job
def partition_row_counts_job(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    """Rows per physical partition after an even repartition of the high-volume trips."""
    return partition_row_counts(read_table(spark, root, "fhvhv_trips").repartition(n))


@job
def fhvhv_license_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """One licence's high-volume trips with pickup and drop-off dates and locations."""
    return fhvhv_license_trips(read_table(spark, root, "fhvhv_trips"))


@job
def fhvhv_hourly_license_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """High-volume trips per licence and pickup hour."""
    return hourly_license_trips(read_table(spark, root, "fhvhv_trips"))


@job
def monthly_fhv_base_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips per dispatching base and pickup month."""
    return monthly_base_trips(star.stg_fhv(read_table(spark, root, "fhv_trips")))


# Reference time of the registered freshness run.
FRESHNESS_NOW = dt.datetime(2021, 1, 2)


@job
def source_freshness_job(spark: SparkSession, root: str, now: dt.datetime = FRESHNESS_NOW) -> DataFrame:
    """Age of the newest pickup in each raw source, with warn and error limits."""
    sources = {"green_trips": (read_table(spark, root, "green_trips"), "lpep_pickup_datetime"),
               "yellow_trips": (read_table(spark, root, "yellow_trips"), "tpep_pickup_datetime")}
    return source_freshness(sources, now)


def _both_services(spark: SparkSession, root: str) -> DataFrame:
    from tripmart.plans.revenue import aligned_trips
    return aligned_trips(read_table(spark, root, "green_trips"), read_table(spark, root, "yellow_trips"))


@job
def approx_distinct_pickup_zones_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct pickup locations per service and month (HyperLogLog)."""
    return approx_distinct_pickup_zones(_both_services(spark, root))


@job
def trip_duration_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th-percentile trip duration per service and month."""
    return trip_duration_quantiles(_both_services(spark, root))
