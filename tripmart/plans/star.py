"""The star pipeline: staging, union, enrichment, trip fact, dimensions and
the monthly zone revenue report.

::

    green  -> stg_green  -+
                          +-> trips_unioned -> trips_enriched -> fact_trips -+-> monthly_zone_revenue
    yellow -> stg_yellow -+        payments ------^    dim_zones -----^      +-> dim_vendors
    for-hire -> stg_fhv

Each model is a pure DataFrame function; the ``*_job`` functions read a data
root, run the chain and store what the model declares (views, tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.session import job
from tripmart.functions.codes import nan_to_null, parse_int_code, to_money, vendor_name
from tripmart.functions.keys import surrogate_key
from tripmart.functions.time import duration_minutes, month_start
from tripmart.operators.dedup import keep_first
from tripmart.operators.joins import bounded_broadcast, role_playing_join
from tripmart.operators.unions import union_with_defaults
from tripmart.sinks.files import store_table
from tripmart.sinks.contract import enforce_contract
from tripmart.sources.tables import read_table

# Development runs read only this pickup window.
DEV_WINDOW = ("2019-01-01", "2019-02-01")

GREEN_STAGED_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
]

ENRICHED_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
    "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

SERVICE_TYPES = ("Green", "Yellow")


def _dev_filter(df: DataFrame, target: str) -> DataFrame:
    if target == "dev":
        lo, hi = DEV_WINDOW
        ts = F.col("pickup_datetime")
        return df.where((ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz")))
    return df


def strict_int(c: str) -> F.Column:
    """A 64-bit code as a 32-bit integer; a value that does not fit fails the job."""
    col = F.col(c)
    fits = col.between(-(2**31), 2**31 - 1)
    return (F.when(col.isNull() | fits, col)
            .otherwise(F.raise_error(F.concat(F.lit(f"{c} does not fit in int: "), col.cast("string"))))
            .cast(T.IntegerType()))


def stg_green(raw: DataFrame, target: str = "prod") -> DataFrame:
    """Green trips with a vendor, typed and renamed (19 columns).

    The landed text codes (rate code, trip type, payment type) are parsed
    leniently; amounts become ``decimal(18,3)`` with NaN as NULL.
    """
    money = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
             "ehail_fee", "improvement_surcharge", "total_amount"]
    cols = {
        "vendor_id": F.col("VendorID").cast("int"),
        "rate_code_id": parse_int_code("RatecodeID"),
        "pickup_location_id": F.col("PULocationID").cast("int"),
        "dropoff_location_id": F.col("DOLocationID").cast("int"),
        "pickup_datetime": F.col("lpep_pickup_datetime"),
        "dropoff_datetime": F.col("lpep_dropoff_datetime"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": F.col("passenger_count").cast("int"),
        "trip_type": parse_int_code("trip_type"),
        "payment_type": parse_int_code("payment_type"),
        **{m: to_money(m) for m in money},
    }
    staged = raw.where(F.col("VendorID").isNotNull()).select(
        *[cols[name].alias(name) for name in GREEN_STAGED_COLUMNS])
    return _dev_filter(staged, target)


YELLOW_STAGED_COLUMNS = [c for c in GREEN_STAGED_COLUMNS if c not in ("trip_type", "ehail_fee")]


def stg_yellow(raw: DataFrame, target: str = "prod") -> DataFrame:
    """Yellow trips with a vendor, typed and renamed (17 columns); casts are strict."""
    money = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
             "improvement_surcharge", "total_amount"]
    cols = {
        "vendor_id": strict_int("VendorID"),
        "rate_code_id": strict_int("RatecodeID"),
        "pickup_location_id": strict_int("PULocationID"),
        "dropoff_location_id": strict_int("DOLocationID"),
        "pickup_datetime": F.col("tpep_pickup_datetime"),
        "dropoff_datetime": F.col("tpep_dropoff_datetime"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": strict_int("passenger_count"),
        "payment_type": strict_int("payment_type"),
        **{m: to_money(m) for m in money},
    }
    staged = raw.where(F.col("VendorID").isNotNull()).select(
        *[cols[name].alias(name) for name in YELLOW_STAGED_COLUMNS])
    return _dev_filter(staged, target)


def stg_fhv(raw: DataFrame, target: str = "prod") -> DataFrame:
    """For-hire dispatches that name a base, renamed (7 columns)."""
    staged = raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num").alias("dispatch_num"),
        nan_to_null("PUlocationID").cast("int").alias("pickup_location_id"),
        nan_to_null("DOlocationID").cast("int").alias("dropoff_location_id"),
        F.col("SR_Flag").cast("string").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("base_num"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
    )
    return _dev_filter(staged, target)


def trips_unioned(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips in one 20-column table with a service label.

    Yellow rows get ``trip_type = 1`` and ``ehail_fee = 0``.
    """
    defaults = {"trip_type": (1, T.IntegerType()), "ehail_fee": (0, schemas.MONEY)}
    return union_with_defaults(
        [green.withColumn("service_type", F.lit("Green")),
         yellow.withColumn("service_type", F.lit("Yellow"))],
        defaults, GREEN_STAGED_COLUMNS + ["service_type"])


def trips_enriched(unioned: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Surrogate trip id, payment description and one row per trip key.

    The kept row has the earliest drop-off (NULL counts as latest); further
    ties go to the row smallest in the remaining columns, in output order.
    """
    coded = unioned.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    order_cols = [c for c in ENRICHED_COLUMNS if c not in ("trip_id", "payment_type_description")]
    deduped = keep_first(coded.select(*order_cols), TRIP_KEY, [("dropoff_datetime", True)])
    # The id depends on the key only, so it is computed once per kept row and
    # left out of the plan entirely when a consumer does not read it.
    with_ids = deduped.withColumn("trip_id", surrogate_key(*TRIP_KEY))
    lookup = bounded_broadcast(payment_types.select(
        F.col("payment_type").alias("__code"), F.col("description").alias("__description")))
    joined = with_ids.join(lookup, with_ids["payment_type"] == lookup["__code"], "left")
    return joined.select(
        *[c for c in ENRICHED_COLUMNS if c != "payment_type_description"],
        F.coalesce(F.col("__description"), F.lit("Unknown")).alias("payment_type_description"))


def dim_zones(zones: DataFrame) -> DataFrame:
    """The zone lookup as the zone dimension; texts are kept exactly."""
    return zones.select(
        F.col("locationid").cast("int").alias("location_id"),
        F.col("borough").cast("string"),
        F.col("zone").cast("string"),
        F.col("service_zone").cast("string"),
    )


def _with_zones_and_duration(trips: DataFrame, zones_dim: DataFrame) -> DataFrame:
    roles = {
        "pickup": ("pickup_location_id", {"borough": "pickup_borough", "zone": "pickup_zone"}),
        "dropoff": ("dropoff_location_id", {"borough": "dropoff_borough", "zone": "dropoff_zone"}),
    }
    joined = role_playing_join(trips, zones_dim, "location_id", roles)
    return joined.withColumn("trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime"))


def fact_trips(enriched: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """The trip fact: enriched trips with both zones and a duration in minutes."""
    return _with_zones_and_duration(enriched, zones_dim).select(*[f.name for f in schemas.FACT_TRIPS.fields])


FHV_FACT_COLUMNS = [
    "dispatch_num", "base_num", "sr_flag", "pickup_location_id", "pickup_borough", "pickup_zone",
    "dropoff_location_id", "dropoff_borough", "dropoff_zone", "pickup_datetime", "dropoff_datetime",
    "trip_duration_minutes",
]


def fact_fhv_trips(staged: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """The for-hire trip fact: one row per staged trip, with both zones (null where unknown) and a duration."""
    return _with_zones_and_duration(staged, zones_dim).select(*FHV_FACT_COLUMNS)


def quarterly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Revenue per service and calendar quarter, beside that of the same quarter one year earlier.

    The earlier quarter is looked up by its month number, so a missing year
    gives null and never an older one.
    """
    quarterly = (fact.where(F.col("pickup_datetime").isNotNull())
                 .groupBy("service_type", F.trunc(F.to_date("pickup_datetime"), "quarter").alias("quarter"))
                 .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")))
    month = F.year("quarter") * 12 + F.month("quarter")
    year_before = Window.partitionBy("service_type").orderBy(month).rangeBetween(-12, -12)
    grown = quarterly.withColumn("prior_revenue", F.max("revenue").over(year_before))
    change = (F.col("revenue") - F.col("prior_revenue")).cast("double")
    return grown.withColumn("growth_pct", F.try_divide(change * 100, F.col("prior_revenue").cast("double")))


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Vendors present in the trip fact, with their names."""
    vendors = fact.select("vendor_id").distinct()
    return vendors.select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))


REVENUE_MEASURES = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
}


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone *name* and service.

    Ids sharing a zone name fall in one group and a trip without a zone is
    reported under ``'Unknown Zone'``.  Partial aggregation runs before the
    shuffle, so a hot zone costs one row per map task.
    """
    grouped = fact.groupBy(
        F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    )
    return grouped.agg(
        *[F.sum(src).alias(name) for name, src in REVENUE_MEASURES.items()],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg(F.col("passenger_count").cast("double")).alias("avg_monthly_passenger_count"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_monthly_trip_distance"),
    )


# ---------------------------------------------------------------- jobs ----

def staged_views(spark: SparkSession, root: str, target: str = "prod") -> dict[str, DataFrame]:
    """Register the three staging models as views over the source tables."""
    views = {
        "stg_green_tripdata": stg_green(read_table(spark, root, "green_trips"), target),
        "stg_yellow_tripdata": stg_yellow(read_table(spark, root, "yellow_trips"), target),
        "stg_fhv_tripdata": stg_fhv(read_table(spark, root, "fhv_trips"), target),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def build_enriched(spark: SparkSession, root: str, target: str = "prod", green: DataFrame | None = None,
                   yellow: DataFrame | None = None) -> DataFrame:
    """Enriched trips of the data root, or of other raw green and yellow rows where given."""
    staged_green = stg_green(green or read_table(spark, root, "green_trips"), target)
    staged_yellow = stg_yellow(yellow or read_table(spark, root, "yellow_trips"), target)
    return trips_enriched(trips_unioned(staged_green, staged_yellow), read_table(spark, root, "payment_type_lookup"))


def build_fact(spark: SparkSession, root: str, target: str = "prod", green: DataFrame | None = None,
               yellow: DataFrame | None = None) -> DataFrame:
    """The trip fact as a plan (not stored), checked against its contract."""
    fact = fact_trips(build_enriched(spark, root, target, green, yellow), dim_zones(read_table(spark, root, "taxi_zones")))
    return enforce_contract(fact, schemas.FACT_TRIPS)


@job
def stg_green_tripdata_job(spark: SparkSession, root: str) -> DataFrame:
    """Green trips with a vendor, typed and renamed, as a view."""
    return staged_views(spark, root)["stg_green_tripdata"]


@job
def stg_yellow_tripdata_job(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with a vendor, typed and renamed, as a view."""
    return staged_views(spark, root)["stg_yellow_tripdata"]


@job
def stg_fhv_tripdata_job(spark: SparkSession, root: str) -> DataFrame:
    """For-hire dispatches that name a base, renamed, as a view."""
    return staged_views(spark, root)["stg_fhv_tripdata"]


@job
def fhv_staged_row_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the staged for-hire model: the yearly for-hire trip figure."""
    return staged_views(spark, root)["stg_fhv_tripdata"].agg(F.count(F.lit(1)).alias("row_count"))


@job
def trips_unioned_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged green and yellow trips in one table with a service label, stored."""
    views = staged_views(spark, root)
    unioned = trips_unioned(views["stg_green_tripdata"], views["stg_yellow_tripdata"])
    return store_table(spark, unioned, "trips_unioned")


@job
def trips_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    """Unioned trips with surrogate ids and payment descriptions, one row per trip key, stored."""
    return store_table(spark, build_enriched(spark, root), "trips_enriched")


@job
def dim_zones_job(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup as the zone dimension, stored as a table."""
    return store_table(spark, dim_zones(read_table(spark, root, "taxi_zones")), "dim_zones")


@job
def fct_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact (deduplicated trips with zones and duration), checked against its contract and stored."""
    return store_table(spark, build_fact(spark, root), "fct_trips")


@job
def fct_fhv_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """The for-hire trip fact (staged trips with zones and duration), stored as a table."""
    fact = fact_fhv_trips(stg_fhv(read_table(spark, root, "fhv_trips")), dim_zones(read_table(spark, root, "taxi_zones")))
    return store_table(spark, fact, "fct_fhv_trips")


@job
def quarterly_revenue_growth_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly revenue of each service against the same quarter one year earlier."""
    return quarterly_revenue_growth(build_fact(spark, root))


@job
def dim_vendors_job(spark: SparkSession, root: str) -> DataFrame:
    """Vendors present in the trip fact with their names, stored as a table."""
    return store_table(spark, dim_vendors(build_fact(spark, root)), "dim_vendors")


@job
def fct_monthly_zone_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report, built from the trip fact and stored as a table."""
    report = monthly_zone_revenue(build_fact(spark, root))
    return store_table(spark, report, "fct_monthly_zone_revenue")
