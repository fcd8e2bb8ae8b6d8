"""Reference SQL for the star pipeline, written for DuckDB over the raw tables.

Each constant states, independently of the DataFrame code in
:mod:`tripmart.plans.star`, what one model returns; the tests run both and
compare.  The fragments compose bottom-up, like the models.
"""

# Lenient text-to-int code parsing and NaN-safe decimal amounts.  NaN is detected
# through its text form: DuckDB folds isnan() on Parquet columns from statistics.
_CODE = ("CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+(\\.0+)?') "
         "THEN TRY_CAST(regexp_extract(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END")
_MONEY = "CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE TRY_CAST({c} AS DECIMAL(18,3)) END"


def _code(c: str) -> str:
    return _CODE.format(c=c)


def _money(c: str) -> str:
    return _MONEY.format(c=c)


STG_GREEN_TRIPDATA_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, {_code('RatecodeID')} AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       {_money('trip_distance')} AS trip_distance, {_code('trip_type')} AS trip_type,
       {_money('fare_amount')} AS fare_amount, {_money('extra')} AS extra, {_money('mta_tax')} AS mta_tax,
       {_money('tip_amount')} AS tip_amount, {_money('tolls_amount')} AS tolls_amount,
       {_money('ehail_fee')} AS ehail_fee, {_money('improvement_surcharge')} AS improvement_surcharge,
       {_money('total_amount')} AS total_amount, {_code('payment_type')} AS payment_type
FROM green_trips WHERE VendorID IS NOT NULL
"""

STG_YELLOW_TRIPDATA_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       {_money('trip_distance')} AS trip_distance,
       {_money('fare_amount')} AS fare_amount, {_money('extra')} AS extra, {_money('mta_tax')} AS mta_tax,
       {_money('tip_amount')} AS tip_amount, {_money('tolls_amount')} AS tolls_amount,
       {_money('improvement_surcharge')} AS improvement_surcharge,
       {_money('total_amount')} AS total_amount, CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_trips WHERE VendorID IS NOT NULL
"""

STG_FHV_TRIPDATA_SQL = """
SELECT dispatching_base_num AS dispatch_num,
       CAST(CASE WHEN CAST(PUlocationID AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE PUlocationID END AS INTEGER) AS pickup_location_id,
       CAST(CASE WHEN CAST(DOlocationID AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE DOlocationID END AS INTEGER) AS dropoff_location_id,
       CAST(SR_Flag AS VARCHAR) AS sr_flag, Affiliated_base_number AS base_num,
       pickup_datetime, dropOff_datetime AS dropoff_datetime
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

FHV_STAGED_ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({STG_FHV_TRIPDATA_SQL})"

TRIPS_UNIONED_SQL = f"""
SELECT *, 'Green' AS service_type FROM ({STG_GREEN_TRIPDATA_SQL})
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance, 1 AS trip_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, CAST(0 AS DECIMAL(18,3)) AS ehail_fee, improvement_surcharge, total_amount,
       payment_type, 'Yellow' AS service_type
FROM ({STG_YELLOW_TRIPDATA_SQL})
"""


def _key_part(c: str) -> str:
    return f"coalesce(CAST(length(CAST({c} AS VARCHAR)) AS VARCHAR) || ':' || CAST({c} AS VARCHAR), '~')"


_TRIP_ID = ("md5(concat_ws('|', " + ", ".join(
    _key_part(c) for c in ("vendor_id", "pickup_datetime", "pickup_location_id", "service_type")) + "))")

TRIPS_ENRICHED_SQL = f"""
WITH u AS ({TRIPS_UNIONED_SQL}),
k AS (
  SELECT {_TRIP_ID} AS trip_id, vendor_id, service_type, rate_code_id, pickup_location_id,
         dropoff_location_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count,
         trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
         improvement_surcharge, total_amount, coalesce(payment_type, 0) AS payment_type
  FROM u),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY dropoff_datetime ASC NULLS LAST, rate_code_id ASC NULLS LAST, dropoff_location_id ASC NULLS LAST,
             store_and_fwd_flag ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
             trip_type ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
             tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST,
             improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, payment_type ASC NULLS LAST) AS rn
  FROM k)
SELECT r.trip_id, r.vendor_id, r.service_type, r.rate_code_id, r.pickup_location_id, r.dropoff_location_id,
       r.pickup_datetime, r.dropoff_datetime, r.store_and_fwd_flag, r.passenger_count, r.trip_distance,
       r.trip_type, r.fare_amount, r.extra, r.mta_tax, r.tip_amount, r.tolls_amount, r.ehail_fee,
       r.improvement_surcharge, r.total_amount, r.payment_type,
       coalesce(p.description, 'Unknown') AS payment_type_description
FROM r LEFT JOIN payment_type_lookup p ON r.payment_type = p.payment_type
WHERE r.rn = 1
"""

DIM_ZONES_SQL = """
SELECT CAST(locationid AS INTEGER) AS location_id, borough, zone, service_zone FROM taxi_zones
"""

FCT_TRIPS_SQL = f"""
WITH e AS ({TRIPS_ENRICHED_SQL}), z AS ({DIM_ZONES_SQL})
SELECT e.trip_id, e.vendor_id, e.service_type, e.rate_code_id, e.pickup_location_id,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone, e.dropoff_location_id,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, e.pickup_datetime, e.dropoff_datetime,
       e.store_and_fwd_flag, e.passenger_count, e.trip_distance, e.trip_type,
       date_diff('minute', e.pickup_datetime, e.dropoff_datetime) AS trip_duration_minutes,
       e.fare_amount, e.extra, e.mta_tax, e.tip_amount, e.tolls_amount, e.ehail_fee,
       e.improvement_surcharge, e.total_amount, e.payment_type, e.payment_type_description
FROM e LEFT JOIN z pz ON e.pickup_location_id = pz.location_id
       LEFT JOIN z dz ON e.dropoff_location_id = dz.location_id
"""

FCT_FHV_TRIPS_SQL = f"""
WITH s AS ({STG_FHV_TRIPDATA_SQL}), z AS ({DIM_ZONES_SQL})
SELECT dispatch_num, base_num, sr_flag, pickup_location_id, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dropoff_location_id, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, pickup_datetime, dropoff_datetime,
       date_diff('minute', pickup_datetime, dropoff_datetime) AS trip_duration_minutes
FROM s LEFT JOIN z pz ON pickup_location_id = pz.location_id LEFT JOIN z dz ON dropoff_location_id = dz.location_id
"""

QUARTERLY_REVENUE_GROWTH_SQL = f"""
WITH q AS (SELECT service_type, CAST(date_trunc('quarter', pickup_datetime) AS DATE) AS quarter, count(*) AS trips,
                  sum(total_amount) AS revenue
           FROM ({FCT_TRIPS_SQL}) WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT q.*, p.revenue AS prior_revenue,
       CASE WHEN p.revenue <> 0 THEN 100 * CAST(q.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth_pct
FROM q LEFT JOIN q p ON p.service_type = q.service_type AND p.quarter + INTERVAL 1 YEAR = q.quarter
"""

DIM_VENDORS_SQL = f"""
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM ({FCT_TRIPS_SQL})
"""

FCT_MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount, sum(ehail_fee) AS revenue_monthly_ehail_fee,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount, count(*) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count, avg(trip_distance) AS avg_monthly_trip_distance
FROM ({FCT_TRIPS_SQL})
GROUP BY 1, 2, 3
"""

TOP_ZONE_FOR_YEAR_SQL = f"""
WITH r AS ({FCT_MONTHLY_ZONE_REVENUE_SQL}),
y AS (SELECT pickup_zone, sum(revenue_monthly_total_amount) AS revenue FROM r
      WHERE service_type = 'Green' AND revenue_month >= DATE '2020-01-01' AND revenue_month < DATE '2021-01-01'
      GROUP BY pickup_zone)
SELECT pickup_zone, revenue, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank FROM y
"""

TRIPS_IN_MONTH_SQL = f"""
SELECT CAST(sum(total_monthly_trips) AS BIGINT) AS trips FROM ({FCT_MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'Green' AND revenue_month = DATE '2019-10-01'
"""


def _check(model: str, test: str, column: str, failures: str, source: str) -> str:
    return (f"SELECT '{model}' AS model, '{test}' AS test, '{column}' AS column_name, "
            f"CAST(({failures}) AS BIGINT) AS failures FROM {source}")


def _not_null(model: str, rel: str, col: str) -> str:
    return _check(model, "not_null", col, f"count(*) FILTER (WHERE {col} IS NULL)", rel)


def _unique(model: str, rel: str, col: str) -> str:
    inner = f"SELECT count(*) FROM (SELECT {col} FROM {rel} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)"
    return f"SELECT '{model}' AS model, 'unique' AS test, '{col}' AS column_name, CAST(({inner}) AS BIGINT) AS failures"


def _accepted(model: str, rel: str, col: str) -> str:
    return _check(model, "accepted_values", col,
                  f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN ('Green', 'Yellow'))", rel)


def _related(model: str, rel: str, col: str, parent: str, key: str) -> str:
    inner = (f"SELECT count(*) FROM {rel} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
             f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})")
    return f"SELECT '{model}' AS model, 'relationships' AS test, '{col}' AS column_name, CAST(({inner}) AS BIGINT) AS failures"


def _report(ctes: str, parts: list[str]) -> str:
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH {ctes}, r AS ({body})\nSELECT model, test, column_name, failures, "
            "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r")


STAR_STAGING_TESTS_SQL = _report(
    f"g AS ({STG_GREEN_TRIPDATA_SQL}), y AS ({STG_YELLOW_TRIPDATA_SQL}), e AS ({TRIPS_ENRICHED_SQL})",
    [_unique("payment_type_lookup", "payment_type_lookup", "payment_type"),
     _not_null("payment_type_lookup", "payment_type_lookup", "payment_type"),
     _not_null("stg_green_tripdata", "g", "vendor_id"), _not_null("stg_green_tripdata", "g", "pickup_datetime"),
     _not_null("stg_yellow_tripdata", "y", "vendor_id"), _not_null("stg_yellow_tripdata", "y", "pickup_datetime"),
     _unique("trips_enriched", "e", "trip_id"), _not_null("trips_enriched", "e", "trip_id")]
    + [_not_null("trips_enriched", "e", c) for c in ("vendor_id", "service_type", "pickup_datetime", "total_amount")]
    + [_accepted("trips_enriched", "e", "service_type")])

_KEY = "pickup_zone, revenue_month, service_type"

STAR_MART_TESTS_SQL = _report(
    f"z AS ({DIM_ZONES_SQL}), f AS ({FCT_TRIPS_SQL}), v AS (SELECT DISTINCT vendor_id FROM f), "
    f"m AS ({FCT_MONTHLY_ZONE_REVENUE_SQL})",
    [_unique("dim_zones", "z", "location_id"), _not_null("dim_zones", "z", "location_id"),
     _unique("dim_vendors", "v", "vendor_id"), _not_null("dim_vendors", "v", "vendor_id"),
     _unique("fct_trips", "f", "trip_id"), _not_null("fct_trips", "f", "trip_id")]
    + [_not_null("fct_trips", "f", c) for c in ("vendor_id", "service_type", "pickup_datetime", "total_amount")]
    + [_accepted("fct_trips", "f", "service_type"),
       _related("fct_trips", "f", "pickup_location_id", "z", "location_id"),
       _related("fct_trips", "f", "dropoff_location_id", "z", "location_id"),
       "SELECT 'fct_monthly_zone_revenue' AS model, 'unique_combination' AS test, "
       f"'{_KEY.replace(' ', '')}' AS column_name, CAST((SELECT count(*) FROM (SELECT {_KEY} FROM m "
       f"GROUP BY {_KEY} HAVING count(*) > 1)) AS BIGINT) AS failures"]
    + [_not_null("fct_monthly_zone_revenue", "m", c)
       for c in ("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount", "total_monthly_trips")]
    + [_accepted("fct_monthly_zone_revenue", "m", "service_type")])
