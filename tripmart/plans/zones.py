"""What happens in and between zones: daily demand and travel times."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.time import duration_seconds
from tripmart.session import job
from tripmart.sinks.files import store_table
from tripmart.sources.tables import read_table

# Pickup time, drop-off time and both location columns of every trip table.
TRIP_ENDS = {
    "yellow_trips": ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"),
    "green_trips": ("lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"),
    "fhv_trips": ("pickup_datetime", "dropOff_datetime", "PUlocationID", "DOlocationID"),
    "fhvhv_trips": ("pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"),
}


def trip_ends(spark: SparkSession, root: str, *tables: str) -> DataFrame:
    """Time and location id of both ends of every trip in ``tables``; ids are doubles, as the for-hire files have them."""
    parts = []
    for table in tables:
        pickup, dropoff, start, end = TRIP_ENDS[table]
        parts.append(read_table(spark, root, table).select(
            F.col(pickup).alias("pickup_datetime"), F.col(dropoff).alias("dropoff_datetime"),
            F.col(start).cast("double").alias("pickup_id"), F.col(end).cast("double").alias("dropoff_id")))
    return reduce(DataFrame.unionByName, parts)


def daily_zone_demand(trips: DataFrame, zones: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Pickups of every zone on every day in ``[start, end)``, days without any included.

    Adds the count of the same zone a week earlier and the mean of the last
    seven days; both look back no farther than ``start``.  Trips are counted
    before they meet the calendar, which has one row per zone and day.
    """
    at = F.col("pickup_datetime")
    counts = (trips.where((at >= F.lit(start).cast("timestamp_ntz")) & (at < F.lit(end).cast("timestamp_ntz")))
              .groupBy("pickup_id", F.to_date(at).alias("day")).agg(F.count(F.lit(1)).alias("trips")))
    calendar = (zones.where(F.lit(start < end)).groupBy(F.col("locationid").alias("location_id")).agg(F.min("zone").alias("zone"))
                .withColumn("day", F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end), 1)))))
    daily = (calendar.join(counts.withColumnRenamed("day", "_day"),
                           (F.col("location_id") == F.col("pickup_id")) & (F.col("day") == F.col("_day")), "left")
             .select("location_id", "day", "zone", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))
    by_day = Window.partitionBy("location_id").orderBy("day")
    return (daily.withColumn("trips_week_before", F.lag("trips", 7).over(by_day))
            .withColumn("avg_7_days", F.avg("trips").over(by_day.rowsBetween(-6, 0))))


def zone_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Median and 90th-percentile minutes from every zone to every other, as observed values.

    Trips are first counted per zone pair and duration, so the ordering step
    sees one row per distinct duration: a busy pair costs no more than a
    quiet one with the same spread.
    """
    known = zones.groupBy("locationid").agg(F.min("zone").alias("zone"))
    minutes = duration_seconds("pickup_datetime", "dropoff_datetime") / F.lit(60.0)
    pair = ["pickup_id", "dropoff_id"]
    counted = (trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
               .groupBy(*pair, minutes.alias("minutes")).agg(F.count(F.lit(1)).alias("n")))
    for role in ("pickup", "dropoff"):
        named = known.select(F.col("locationid").alias(f"{role}_location_id"), F.col("zone").alias(f"{role}_zone"))
        counted = counted.join(named, F.col(f"{role}_id") == F.col(f"{role}_location_id"))
    through = F.sum("n").over(Window.partitionBy(*pair).orderBy("minutes"))
    total = F.sum("n").over(Window.partitionBy(*pair))
    ranked = counted.withColumn("_through", through).withColumn("_total", total)
    return (ranked.groupBy("pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone")
            .agg(F.sum("n").alias("trips"),
                 F.min(F.when(F.col("_through") * 10 >= F.col("_total") * 5, F.col("minutes"))).alias("median_minutes"),
                 F.min(F.when(F.col("_through") * 10 >= F.col("_total") * 9, F.col("minutes"))).alias("p90_minutes")))


def daily_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and a bitmap of the zones picked up in, per day and service; trips outside all ``zones`` are left out.

    Bitmaps merge exactly, so longer periods and services taken together are
    answered from this small table.  Ids far apart fall into several buckets.
    """
    known = zones.select(F.col("locationid").cast("long").alias("zone_id")).distinct()
    zone = F.col("zone_id")
    return (trips.join(known, F.col("pickup_id") == zone.cast("double"))
            .groupBy(F.to_date("pickup_datetime").alias("day"), "service", F.bitmap_bucket_number(zone).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("trips"), F.bitmap_construct_agg(F.bitmap_bit_position(zone)).alias("zones")))


def zone_coverage(daily: DataFrame) -> DataFrame:
    """Trips and exact number of zones per day, month and year, for each service and for ``all``, from :func:`daily_coverage`."""
    kinds = F.array(*[F.struct(F.lit(kind).alias("period_type"), F.trunc("day", kind).alias("period_start")) for kind in ("month", "year")],
                    F.struct(F.lit("day").alias("period_type"), F.col("day").alias("period_start")))
    spread = (daily.select("bucket", "trips", "zones", "service", F.inline(kinds))
              .withColumn("service", F.explode(F.array("service", F.lit("all")))))
    key = ["period_type", "period_start", "service"]
    merged = spread.groupBy(*key, "bucket").agg(F.sum("trips").alias("trips"), F.bitmap_count(F.bitmap_or_agg("zones")).alias("zones"))
    return merged.groupBy(*key).agg(F.sum("trips").alias("trips"), F.sum("zones").alias("zones"))


@job
def zone_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """How many zones each service, and all together, picked up in per day, month and year, from one stored daily table."""
    trips = [trip_ends(spark, root, table).withColumn("service", F.lit(table.removesuffix("_trips"))) for table in TRIP_ENDS]
    daily = store_table(spark, daily_coverage(reduce(DataFrame.unionByName, trips), read_table(spark, root, "taxi_zones")), "daily_coverage")
    return zone_coverage(daily)


@job
def daily_zone_demand_job(spark: SparkSession, root: str, start: dt.date = dt.date(2019, 1, 1),
                          end: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Gapless daily yellow and green pickups per zone with a seven-day mean, as input for demand forecasts."""
    trips = trip_ends(spark, root, "yellow_trips", "green_trips")
    return daily_zone_demand(trips, read_table(spark, root, "taxi_zones"), start, end)


@job
def zone_travel_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Typical and slow travel times between zones over the trips of all four services."""
    return zone_travel_times(trip_ends(spark, root, *TRIP_ENDS), read_table(spark, root, "taxi_zones"))
