"""Declared data tests of the star pipeline and the fact table's schema contract.

Each suite builds its models once, stores the ones several tests read, and
reports one row per declared test.  A run with ``fail=True`` raises after
the whole report has been produced, so every failure is visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators.quality import Check, raise_on_failure, run_checks
from tripmart.plans import star
from tripmart.session import job
from tripmart.sinks.contract import check_contract
from tripmart.sinks.files import store_table
from tripmart.sources.tables import read_table
from tripmart.workspace import new_folder

SERVICE_TYPES = star.SERVICE_TYPES


def staging_checks() -> list[Check]:
    checks = [Check("payment_type_lookup", "unique", ("payment_type",)),
              Check("payment_type_lookup", "not_null", ("payment_type",))]
    for model in ("stg_green_tripdata", "stg_yellow_tripdata"):
        checks += [Check(model, "not_null", ("vendor_id",)), Check(model, "not_null", ("pickup_datetime",))]
    checks += [Check("trips_enriched", "unique", ("trip_id",)),
               Check("trips_enriched", "not_null", ("trip_id",))]
    checks += [Check("trips_enriched", "not_null", (c,))
               for c in ("vendor_id", "service_type", "pickup_datetime", "total_amount")]
    checks.append(Check("trips_enriched", "accepted_values", ("service_type",), values=SERVICE_TYPES))
    return checks


def mart_checks(zones_dim: DataFrame) -> list[Check]:
    checks = []
    for model, key in (("dim_zones", "location_id"), ("dim_vendors", "vendor_id")):
        checks += [Check(model, "unique", (key,)), Check(model, "not_null", (key,))]
    checks += [Check("fct_trips", "unique", ("trip_id",)), Check("fct_trips", "not_null", ("trip_id",))]
    checks += [Check("fct_trips", "not_null", (c,))
               for c in ("vendor_id", "service_type", "pickup_datetime", "total_amount")]
    checks.append(Check("fct_trips", "accepted_values", ("service_type",), values=SERVICE_TYPES))
    checks += [Check("fct_trips", "relationships", (c,), parent=zones_dim, parent_key="location_id")
               for c in ("pickup_location_id", "dropoff_location_id")]
    key = ("pickup_zone", "revenue_month", "service_type")
    checks.append(Check("fct_monthly_zone_revenue", "unique_combination", key))
    checks += [Check("fct_monthly_zone_revenue", "not_null", (c,))
               for c in key + ("revenue_monthly_total_amount", "total_monthly_trips")]
    checks.append(Check("fct_monthly_zone_revenue", "accepted_values", ("service_type",), values=SERVICE_TYPES))
    return checks


def run_staging_tests(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    views = star.staged_views(spark, root)
    payments = read_table(spark, root, "payment_type_lookup")
    unioned = star.trips_unioned(views["stg_green_tripdata"], views["stg_yellow_tripdata"])
    enriched = store_table(spark, star.trips_enriched(unioned, payments), "trips_enriched")
    tables = {"payment_type_lookup": payments, "trips_enriched": enriched,
              "stg_green_tripdata": views["stg_green_tripdata"],
              "stg_yellow_tripdata": views["stg_yellow_tripdata"]}
    report = store_table(spark, run_checks(spark, tables, staging_checks()), "star_staging_tests")
    return raise_on_failure(report) if fail else report


def run_mart_tests(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    zones_dim = store_table(spark, star.dim_zones(read_table(spark, root, "taxi_zones")), "dim_zones")
    fact = store_table(spark, star.build_fact(spark, root), "fct_trips")
    tables = {
        "dim_zones": zones_dim,
        "dim_vendors": store_table(spark, star.dim_vendors(fact), "dim_vendors"),
        "fct_trips": fact,
        "fct_monthly_zone_revenue": store_table(spark, star.monthly_zone_revenue(fact), "fct_monthly_zone_revenue"),
    }
    report = store_table(spark, run_checks(spark, tables, mart_checks(zones_dim)), "star_mart_tests")
    return raise_on_failure(report) if fail else report


def write_fact_with_contract(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """The contract report; the fact is written only when every column is 'ok'."""
    report = check_contract(fact, schemas.FACT_TRIPS)
    if report.where(F.col("status") != "ok").limit(1).count() == 0:
        fact.write.mode("overwrite").parquet(path)
    return report


@job
def star_staging_tests_job(spark: SparkSession, root: str) -> DataFrame:
    """The declared data tests of the payment seed, the staging models and the enriched trips; a failing one ends the run."""
    return run_staging_tests(spark, root, fail=True)


@job
def star_mart_tests_job(spark: SparkSession, root: str, enforce: bool = False) -> DataFrame:
    """The declared data tests of the dimensions, the trip fact and the monthly report; ``enforce`` lets a failing one end the run."""
    return run_mart_tests(spark, root, enforce)


@job
def fct_trips_schema_contract_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare the trip fact's columns with its declared contract; write the fact only when all match."""
    fact = star.fact_trips(star.build_enriched(spark, root), star.dim_zones(read_table(spark, root, "taxi_zones")))
    return write_fact_with_contract(spark, fact, new_folder(spark, "fct_trips"))
