"""Revenue jobs over raw green and yellow trips: monthly per location id,
hourly per zone, the two services side by side, and trip counts per service.

These read the landed files directly (no cleaning, no deduplication), so
repeats and dirty rows count, and NaN amounts propagate into sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.time import hour_start, month_start
from tripmart.operators.joins import full_outer_align
from tripmart.operators.unions import union_common
from tripmart.session import job
from tripmart.sinks.files import single_file_write, store_table
from tripmart.sources.tables import read_table
from tripmart.workspace import new_folder

# The services whose meter records share a layout, and their time prefix.
METERED = {"green": ("green_trips", "lpep"), "yellow": ("yellow_trips", "tpep")}


def unify_times(raw: DataFrame, prefix: str) -> DataFrame:
    """Rename ``<prefix>_pickup/dropoff_datetime`` to ``pickup/dropoff_datetime``."""
    return raw.withColumnsRenamed({f"{prefix}_pickup_datetime": "pickup_datetime",
                                   f"{prefix}_dropoff_datetime": "dropoff_datetime"})


def aligned_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow rows on their shared columns, labelled ``service_type``."""
    return union_common({"green": unify_times(green, "lpep"), "yellow": unify_times(yellow, "tpep")})


MONTHLY_SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
    "revenue_monthly_congestion_surcharge": "congestion_surcharge",
}


def monthly_location_revenue(trips: DataFrame) -> DataFrame:
    """Per pickup location id, month and service: eight sums and two means."""
    grouped = trips.groupBy(
        F.col("PULocationID").cast("int").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    )
    return grouped.agg(
        *[F.sum(src).alias(name) for name, src in MONTHLY_SUMS.items()],
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    )


def service_trip_counts(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Rows per service; a service without rows still reports 0."""
    counts = trips.groupBy("service_type").agg(F.count(F.lit(1)).alias("trips"))
    services = spark.createDataFrame([(s,) for s in METERED], "service_type string")
    joined = services.join(F.broadcast(counts), "service_type", "left")
    return joined.select("service_type", F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"))


def hourly_zone_revenue(trips: DataFrame, since: dt.datetime) -> DataFrame:
    """Per pickup hour and pickup location id since ``since``: amount and row count."""
    recent = trips.where(F.col("pickup_datetime") >= F.lit(since).cast("timestamp_ntz"))
    grouped = recent.groupBy(hour_start("pickup_datetime").alias("hour"),
                             F.col("PULocationID").cast("int").alias("zone"))
    return grouped.agg(F.sum("total_amount").alias("amount"),
                       F.count(F.lit(1)).alias("number_records"))


def hourly_revenue_comparison(green_hourly: DataFrame, yellow_hourly: DataFrame) -> DataFrame:
    """Both services' hourly zone revenue side by side for every (hour, zone) either has."""
    g = green_hourly.withColumnsRenamed({"amount": "green_amount", "number_records": "green_number_records"})
    y = yellow_hourly.withColumnsRenamed({"amount": "yellow_amount", "number_records": "yellow_number_records"})
    joined = full_outer_align(g, y, ["hour", "zone"])
    return joined.select("hour", "zone", "green_amount", "green_number_records",
                         "yellow_amount", "yellow_number_records")


# ----------------------------------------------------------------- jobs ----

DEFAULT_SINCE = dt.datetime(2020, 1, 1)


def service_trips(spark: SparkSession, root: str, service: str) -> DataFrame:
    table, prefix = METERED[service]
    return unify_times(read_table(spark, root, table), prefix)


def run_monthly_location_revenue(spark: SparkSession, green_path: str, yellow_path: str,
                                 output_path: str) -> DataFrame:
    """Read both inputs, compute the monthly report and overwrite it as one file."""
    trips = aligned_trips(spark.read.parquet(green_path), spark.read.parquet(yellow_path))
    single_file_write(monthly_location_revenue(trips), output_path)
    return spark.read.parquet(output_path)


@job
def monthly_location_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per pickup location id and service over raw trips, written as one file."""
    return run_monthly_location_revenue(
        spark, f"{root}/green_trips.parquet", f"{root}/yellow_trips.parquet",
        new_folder(spark, "monthly_location_revenue"))


@job
def service_trip_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips per service after aligning green and yellow on their shared columns."""
    trips = aligned_trips(read_table(spark, root, "green_trips"), read_table(spark, root, "yellow_trips"))
    return service_trip_counts(spark, trips)


@job
def hourly_zone_revenue_job(spark: SparkSession, root: str, service: str = "green",
                            since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Amount and trip count per pickup hour and location of one service since a start time."""
    hourly = hourly_zone_revenue(service_trips(spark, root, service), since)
    return store_table(spark, hourly, f"hourly_zone_revenue_{service}")


@job
def hourly_revenue_comparison_job(spark: SparkSession, root: str,
                                  since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Green and yellow hourly zone revenue side by side, both stored before the join."""
    green = store_table(spark, hourly_zone_revenue(service_trips(spark, root, "green"), since),
                        "hourly_zone_revenue_green")
    yellow = store_table(spark, hourly_zone_revenue(service_trips(spark, root, "yellow"), since),
                         "hourly_zone_revenue_yellow")
    return store_table(spark, hourly_revenue_comparison(green, yellow), "hourly_revenue_comparison")
