"""Declared schemas of the tables tripmart reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 3)

# Raw green meter records as landed (codes are text).
GREEN_RAW = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("RatecodeID", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("ehail_fee", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("trip_type", T.StringType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
])

# Raw yellow meter records as landed.
YELLOW_RAW = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
])

# Typed monthly CSV files: every integer code is a 32-bit int.
GREEN_CSV = T.StructType([
    T.StructField(f.name, T.IntegerType() if f.name in
                  ("RatecodeID", "payment_type", "trip_type") else f.dataType)
    for f in GREEN_RAW.fields
])
YELLOW_CSV = T.StructType([
    T.StructField(f.name, T.IntegerType() if isinstance(f.dataType, T.LongType) else f.dataType)
    for f in YELLOW_RAW.fields
])


def _struct(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "money": MONEY,
}

# The normalized landed-trips table (20 columns).
LANDED_TRIPS = _struct(
    "vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,"
    " passenger_count int, trip_distance double, ratecode_id int, store_and_fwd_flag string,"
    " pickup_location_id int, dropoff_location_id int, payment_type int, fare_amount double,"
    " extra double, mta_tax double, tip_amount double, tolls_amount double,"
    " improvement_surcharge double, total_amount double, congestion_surcharge double,"
    " taxi_type string, extracted_at timestamp"
)

# The staged-trips table: landed columns plus the payment name.
STAGED_TRIPS = T.StructType(LANDED_TRIPS.fields + [T.StructField("payment_type_name", T.StringType())])

# Key of a staged trip: service and vendor are deliberately not part of it.
STAGED_TRIP_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id",
                   "dropoff_location_id", "fare_amount"]

# The trip fact table contract (27 columns, in order).
FACT_TRIPS = _struct(
    "trip_id string, vendor_id int, service_type string, rate_code_id int,"
    " pickup_location_id int, pickup_borough string, pickup_zone string,"
    " dropoff_location_id int, dropoff_borough string, dropoff_zone string,"
    " pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, store_and_fwd_flag string,"
    " passenger_count int, trip_distance money, trip_type int, trip_duration_minutes bigint,"
    " fare_amount money, extra money, mta_tax money, tip_amount money, tolls_amount money,"
    " ehail_fee money, improvement_surcharge money, total_amount money, payment_type int,"
    " payment_type_description string"
)

# One API trip record as served by the paged trip feed.
API_TRIP_RECORD = T.StructType([
    T.StructField("vendor_name", T.StringType()),
    T.StructField("pickup_at", T.StringType()),
    T.StructField("dropoff_at", T.StringType()),
    T.StructField("passengers", T.LongType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("pickup_lon", T.DoubleType()),
    T.StructField("pickup_lat", T.DoubleType()),
    T.StructField("dropoff_lon", T.DoubleType()),
    T.StructField("dropoff_lat", T.DoubleType()),
    T.StructField("rate_code", T.StringType()),
    T.StructField("payment", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("surcharge", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip", T.DoubleType()),
    T.StructField("tolls", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
])

# A fetched response of a paged API: the shape both live fetches and stored
# responses share.
PAGE_RESPONSE = _struct(
    "endpoint string, page int, fetched_at timestamp, status int, body string"
)

NAMED = T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))

# One book as returned by the keyed book API.
BOOK_RECORD = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("authors", NAMED),
    T.StructField("publish_date", T.StringType()),
    T.StructField("publishers", NAMED),
    T.StructField("number_of_pages", T.LongType()),
    T.StructField("subjects", NAMED),
])

# One player profile as returned by the profile API.
PLAYER_PROFILE = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("followers", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("joined", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("name", T.StringType()),
])
