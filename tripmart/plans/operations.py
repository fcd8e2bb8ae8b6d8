"""Reports for running the fleet: trips under way, demand forecasts, and why two revenue figures differ."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.time import duration_seconds
from tripmart.plans import interval, star, zones
from tripmart.session import job
from tripmart.sources.tables import read_table


def peak_trips_under_way(trips: DataFrame, max_hours: float = 24) -> DataFrame:
    """The largest number of trips under way at one moment of each day, and the first such moment, per service.

    A trip counts from its pickup up to, but not including, its drop-off; one
    longer than ``max_hours`` is a meter left running and does not count.

    Each trip is cut at midnight, so every day stands alone.  Starts and ends
    are added up per moment before they are ordered: a day has at most as
    many rows to order as moments at which something changed.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    valid = trips.where((end > start) & (end <= start + F.make_dt_interval(secs=F.lit(max_hours * 3600))))
    days = valid.select("service_type", start, end, F.explode(F.sequence(F.to_date(start), F.to_date(end - F.expr("INTERVAL 1 MICROSECOND"))))
                        .alias("day"))
    begins = F.struct(F.greatest(start, F.col("day").cast("timestamp_ntz")).alias("at"), F.lit(1).alias("change"))
    ends = F.when(F.to_date(end) == F.col("day"), F.struct(end.alias("at"), F.lit(-1).alias("change")))
    changes = (days.select("service_type", "day", F.inline(F.array_compact(F.array(begins, ends))))
               .groupBy("service_type", "day", "at").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("service_type", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (changes.withColumn("trips", F.sum("change").over(so_far)).groupBy("service_type", "day")
            .agg(F.max("trips").alias("peak_trips"), F.min_by("at", F.struct(-F.col("trips"), "at")).alias("peak_at")))


def revenue_reconciliation(fact: DataFrame, staged: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Trips and revenue of the fact and of the staged trips per service and pickup day, and what only one of them has.

    Rows match on vendor, pickup time, pickup location and service, nulls
    being equal; only pickups in ``[start, end)`` count.  Both sides are added up
    per match key in one aggregation, so repeated trips never multiply.
    """

    def side(rows: DataFrame, service, name: str) -> DataFrame:
        inside = rows.where((F.col("pickup_datetime") >= F.lit(start).cast("timestamp_ntz"))
                            & (F.col("pickup_datetime") < F.lit(end).cast("timestamp_ntz")))
        return inside.select(service.alias("service_type"), F.col("vendor_id").cast("bigint").alias("vendor_id"), "pickup_datetime",
                             F.col("pickup_location_id").cast("bigint").alias("pickup_location_id"),
                             F.col("total_amount").alias(f"{name}_amount"), F.lit(1).alias(f"{name}_row"))

    both = side(fact, F.col("service_type"), "fact").unionByName(side(staged, F.initcap("taxi_type"), "staged"), allowMissingColumns=True)
    keyed = (both.groupBy("service_type", "vendor_id", "pickup_datetime", "pickup_location_id")
             .agg(*[F.sum(f"{name}_{of}").alias(f"{name}_{of}") for name in ("fact", "staged") for of in ("row", "amount")]))

    def totals(name: str, other: str) -> list:
        alone = F.col(f"{other}_row").isNull()
        kind = "decimal(28,3)" if name == "fact" else "double"
        return [F.coalesce(F.sum(F.when(counts, F.col(f"{name}_{of}"))), F.lit(0)).cast(to).alias(f"{label}_{shown}")
                for label, counts in ((name, F.lit(True)), (f"{name}_only", alone))
                for of, shown, to in (("row", "trips", "bigint"), ("amount", "revenue", kind))]

    found = keyed.groupBy("service_type", F.to_date("pickup_datetime").alias("pickup_date")).agg(*totals("fact", "staged"), *totals("staged", "fact"))
    return found.select("service_type", "pickup_date", "fact_trips", "fact_revenue", "staged_trips", "staged_revenue",
                        "fact_only_trips", "fact_only_revenue", "staged_only_trips", "staged_only_revenue")


def forecast_demand(demand: DataFrame, first_day: dt.date, days: int = 28, weeks: int = 8) -> DataFrame:
    """Daily pickups expected in every zone for ``days`` days from ``first_day`` on.

    The forecast is the zone's mean on the same weekday over the ``weeks`` weeks
    before ``first_day``.  Later days are never read, and a zone without
    pickups in those weeks is expected to have none.
    """
    weekday = F.dayofweek("day").alias("weekday")
    past = (demand.where(F.col("day").between(F.lit(first_day - dt.timedelta(weeks=weeks)), F.lit(first_day - dt.timedelta(days=1))))
            .groupBy("location_id", weekday).agg(F.avg("trips").alias("mean_trips")))
    coming = demand.select("location_id").distinct().select("location_id", F.explode(
        F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1)))).alias("day"))
    return (coming.withColumn("weekday", weekday).join(past, ["location_id", "weekday"], "left")
            .select("location_id", "day", F.coalesce("mean_trips", F.lit(0.0)).alias("predicted_trips")))


@job
def peak_trips_under_way_job(spark: SparkSession, root: str, max_hours: float = 24) -> DataFrame:
    """The busiest moment of each day per service, and how many trips were under way then."""
    return peak_trips_under_way(star.build_fact(spark, root), max_hours)


@job
def revenue_reconciliation_job(spark: SparkSession, root: str, start: dt.date = interval.SERVICE_WINDOW[0],
                               end: dt.date = interval.SERVICE_WINDOW[1]) -> DataFrame:
    """Why the trip fact and the staged trips give different revenue, per service and day."""
    return revenue_reconciliation(star.build_fact(spark, root), interval.staged_trips(spark, root, start, end), start, end)


@job
def zone_demand_forecast_job(spark: SparkSession, root: str, first_day: dt.date = dt.date(2020, 12, 1)) -> DataFrame:
    """Forecast daily pickups of every zone for four weeks, beside the pickups that came."""
    start, end = interval.SERVICE_WINDOW
    demand = zones.daily_zone_demand(zones.trip_ends(spark, root, "yellow_trips", "green_trips"),
                                     read_table(spark, root, "taxi_zones"), start, end).select("location_id", "day", "trips")
    return (forecast_demand(demand, first_day).join(demand, ["location_id", "day"], "left")
            .select("location_id", "day", "trips", "predicted_trips"))
