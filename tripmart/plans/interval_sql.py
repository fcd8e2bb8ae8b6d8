"""Reference SQL for the interval pipeline, written for DuckDB over the raw tables.

States what the landed, staged and report tables hold for the window the
registered jobs use (every yellow and green file; pickups in 2019-2020),
independently of :mod:`tripmart.plans.interval`.
"""

from tripmart.plans.star_sql import _CODE


def _d(c: str) -> str:
    return f"CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END AS {c}"


_MONEY = ", ".join(_d(c) for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                                  "improvement_surcharge", "total_amount", "congestion_surcharge"))


def landed_trips_sql(services=("yellow", "green"), first_month: str | None = None,
                     end_month: str | None = None, extracted_at: str = "2024-01-01 00:00:00") -> str:
    """Landed rows of the services' monthly files for months in ``[first_month, end_month)`` ('YYYY-MM')."""
    ext = f"TIMESTAMPTZ '{extracted_at}+00' AS extracted_at"
    parts = []
    for service in services:
        where = ""
        if first_month is not None:
            where = (f" WHERE filename >= '{service}_tripdata_{first_month}.csv'"
                     f" AND filename < '{service}_tripdata_{end_month}.csv'")
        parts.append((_YELLOW if service == "yellow" else _GREEN).format(ext=ext, where=where))
    return "\nUNION ALL\n".join(parts)


_YELLOW = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, CAST(passenger_count AS INTEGER) AS passenger_count,
       {_d('trip_distance')}, CAST(RatecodeID AS INTEGER) AS ratecode_id, store_and_fwd_flag,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(payment_type AS INTEGER) AS payment_type, {_MONEY}, 'yellow' AS taxi_type, {{ext}}
FROM yellow_trips{{where}}
"""

_GREEN = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime, CAST(passenger_count AS INTEGER) AS passenger_count,
       {_d('trip_distance')}, {_CODE.format(c='RatecodeID')} AS ratecode_id,
       store_and_fwd_flag, CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       {_CODE.format(c='payment_type')} AS payment_type, {_MONEY}, 'green' AS taxi_type, {{ext}}
FROM green_trips{{where}}
"""

LANDED_TRIPS_SQL = landed_trips_sql()
MONTHLY_TRIP_INGEST_SQL = landed_trips_sql(("yellow",))

REJECTED_TRIPS_SQL = f"""
SELECT * EXCLUDE (extracted_at), list_filter([
    CASE WHEN pickup_datetime IS NULL OR pickup_datetime < TIMESTAMP '2019-01-01'
              OR pickup_datetime >= TIMESTAMP '2021-01-01' THEN 'outside_window' END,
    CASE WHEN dropoff_datetime IS NULL THEN 'no_dropoff' END,
    CASE WHEN fare_amount IS NULL THEN 'no_fare_amount' WHEN fare_amount < 0 THEN 'negative_fare_amount' END,
    CASE WHEN total_amount IS NULL THEN 'no_total_amount' WHEN total_amount < 0 THEN 'negative_total_amount' END,
    CASE WHEN trip_distance IS NULL THEN 'no_trip_distance' WHEN trip_distance < 0 THEN 'negative_trip_distance' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM ({LANDED_TRIPS_SQL}) WHERE len(reasons) > 0
"""


def staged_trips_sql(start: str = "2019-01-01", end: str = "2021-01-01", landed: str = LANDED_TRIPS_SQL) -> str:
    """Staged rows for pickups in ``[start, end)`` over the given landed rows."""
    return f"""
WITH l AS ({landed}),
f AS (
  SELECT * FROM l
  WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}'
    AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND fare_amount >= 0 AND total_amount >= 0 AND trip_distance >= 0),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
    ORDER BY extracted_at DESC NULLS LAST, vendor_id ASC NULLS LAST, passenger_count ASC NULLS LAST,
             trip_distance ASC NULLS LAST, ratecode_id ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
             payment_type ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
             tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST,
             total_amount ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, taxi_type ASC NULLS LAST) AS rn
  FROM f)
SELECT r.vendor_id, r.pickup_datetime, r.dropoff_datetime, r.passenger_count, r.trip_distance, r.ratecode_id,
       r.store_and_fwd_flag, r.pickup_location_id, r.dropoff_location_id, r.payment_type, r.fare_amount,
       r.extra, r.mta_tax, r.tip_amount, r.tolls_amount, r.improvement_surcharge, r.total_amount,
       r.congestion_surcharge, r.taxi_type, r.extracted_at, p.payment_type_name
FROM r LEFT JOIN payment_lookup p ON r.payment_type = p.payment_type_id
WHERE r.rn = 1
"""


STAGED_TRIPS_SQL = staged_trips_sql()


def _units(c: str) -> str:
    # Value in exact 1e-10 units, as DuckDB reads a double into a decimal.
    return f"CAST(round({c} * 10000000000) AS HUGEINT)"


def _round_sum(c: str) -> str:
    s = f"sum({_units(c)})"
    return (f"CAST(sign({s}) * ((2 * abs({s}) + 100000000) // 200000000) AS DOUBLE) / 100")


def _round_mean(c: str) -> str:
    s = f"sum({_units(c)})"
    n = f"CAST(NULLIF(count({c}), 0) AS HUGEINT)"
    return (f"CAST(sign({s}) * ((2 * abs({s}) + {n} * 100000000) // (2 * {n} * 100000000)) AS DOUBLE) / 100")


DAILY_TRIPS_REPORT_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type,
       coalesce(payment_type_name, 'unknown') AS payment_type_name,
       count(*) AS total_trips, CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       {_round_sum('trip_distance')} AS total_distance_miles,
       {_round_sum('fare_amount')} AS total_fare_amount,
       {_round_sum('tip_amount')} AS total_tip_amount,
       {_round_sum('total_amount')} AS total_revenue,
       {_round_mean('trip_distance')} AS avg_trip_distance_miles,
       {_round_mean('fare_amount')} AS avg_fare_amount
FROM ({STAGED_TRIPS_SQL})
GROUP BY 1, 2, 3
"""


def _check(asset: str, check: str, column: str, failures: str, source: str = "") -> str:
    src = f" FROM {source}" if source else ""
    return (f"SELECT '{asset}' AS asset, '{check}' AS check_name, '{column}' AS column_name, "
            f"CAST(({failures}) AS BIGINT) AS failures{src}")


def _nn(asset: str, rel: str, col: str) -> str:
    return _check(asset, "not_null", col, f"count(*) FILTER (WHERE {col} IS NULL)", rel)


def _nonneg(asset: str, rel: str, col: str) -> str:
    return _check(asset, "non_negative", col, f"count(*) FILTER (WHERE {col} < 0)", rel)


_KEY5 = "pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount"
_MEASURES = ("total_trips", "total_passengers", "total_distance_miles", "total_fare_amount", "total_tip_amount",
             "total_revenue", "avg_trip_distance_miles", "avg_fare_amount")

_CHECK_PARTS = (
    [_nn("landed_trips", "l", "pickup_datetime"), _nn("landed_trips", "l", "taxi_type"),
     _nn("payment_lookup", "payment_lookup", "payment_type_id"),
     _check("payment_lookup", "unique", "payment_type_id",
            "SELECT count(*) FROM (SELECT payment_type_id FROM payment_lookup WHERE payment_type_id IS NOT NULL "
            "GROUP BY payment_type_id HAVING count(*) > 1)"),
     _nn("payment_lookup", "payment_lookup", "payment_type_name"),
     _nn("staged_trips", "s", "pickup_datetime"), _nn("staged_trips", "s", "dropoff_datetime"),
     _nn("staged_trips", "s", "taxi_type"), _nonneg("staged_trips", "s", "fare_amount"),
     _nonneg("staged_trips", "s", "total_amount"), _nonneg("staged_trips", "s", "trip_distance"),
     _check("staged_trips", "no_duplicate_trips", _KEY5.replace(" ", ""),
            f"count(*) - count(DISTINCT ({_KEY5}))", "s"),
     _nn("trips_report", "r", "pickup_date"), _nn("trips_report", "r", "taxi_type")]
    + [_nonneg("trips_report", "r", m) for m in _MEASURES])

INTERVAL_CHECKS_SQL = (
    f"WITH l AS ({LANDED_TRIPS_SQL}), s AS ({STAGED_TRIPS_SQL}), r AS ({DAILY_TRIPS_REPORT_SQL}), "
    "c AS (" + "\nUNION ALL\n".join(_CHECK_PARTS) + ")\n"
    "SELECT asset, check_name, column_name, failures, "
    "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM c")
