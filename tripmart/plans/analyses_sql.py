"""Reference SQL (DuckDB, over the raw tables) for the revenue jobs and analyses."""

_ALIGNED = """
SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       PULocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, 'green' AS service_type FROM green_trips
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, 'yellow' FROM yellow_trips
"""

MONTHLY_LOCATION_REVENUE_SQL = f"""
SELECT CAST(PULocationID AS INTEGER) AS revenue_zone, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount,
       sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       avg(passenger_count) AS avg_monthly_passenger_count, avg(trip_distance) AS avg_monthly_trip_distance
FROM ({_ALIGNED}) GROUP BY 1, 2, 3
"""

SERVICE_TRIP_COUNTS_SQL = """
SELECT 'green' AS service_type, (SELECT count(*) FROM green_trips) AS trips
UNION ALL SELECT 'yellow', (SELECT count(*) FROM yellow_trips)
"""

HOURLY_ZONE_REVENUE_SQL = """
SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, CAST(PULocationID AS INTEGER) AS zone,
       sum(total_amount) AS amount, count(*) AS number_records
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2
"""

HOURLY_REVENUE_COMPARISON_SQL = f"""
WITH g AS ({HOURLY_ZONE_REVENUE_SQL}),
y AS (SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, CAST(PULocationID AS INTEGER) AS zone,
             sum(total_amount) AS amount, count(*) AS number_records
      FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2)
SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
       g.amount AS green_amount, g.number_records AS green_number_records,
       y.amount AS yellow_amount, y.number_records AS yellow_number_records
FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone
"""

SHORT_TRIP_COUNT_SQL = """
SELECT count(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-11-01' AND lpep_dropoff_datetime < TIMESTAMP '2019-12-01'
  AND trip_distance <= 1
"""

LONGEST_DISTANCE_DAY_SQL = """
WITH b AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance FROM green_trips
           WHERE trip_distance < 100 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan'))
SELECT DISTINCT pickup_date, trip_distance FROM b WHERE trip_distance = (SELECT max(trip_distance) FROM b)
"""

TOP_PICKUP_ZONE_FOR_DAY_SQL = """
WITH t AS (SELECT z.zone, sum(g.total_amount) AS total_amount
           FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.locationid
           WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2019-11-18' GROUP BY z.zone)
SELECT zone, total_amount, CAST(rank() OVER (ORDER BY total_amount DESC NULLS LAST) AS INTEGER) AS rank FROM t
"""

LARGEST_TIP_DROPOFF_ZONE_SQL = """
WITH t AS (SELECT CAST(g.DOLocationID AS INTEGER) AS dropoff_location_id, max(g.tip_amount) AS max_tip
           FROM green_trips g
           WHERE g.PULocationID = 74 AND g.lpep_pickup_datetime >= TIMESTAMP '2019-11-01'
             AND g.lpep_pickup_datetime < TIMESTAMP '2019-12-01'
           GROUP BY 1),
n AS (SELECT t.dropoff_location_id, z.zone AS dropoff_zone, t.max_tip FROM t JOIN taxi_zones z ON t.dropoff_location_id = z.locationid)
SELECT *, CAST(rank() OVER (ORDER BY max_tip DESC NULLS LAST) AS INTEGER) AS rank FROM n
"""

ROWS_BY_FILE_RANGE_SQL = """
SELECT 'yellow' AS service, count(*) FILTER (WHERE filename >= 'yellow_tripdata_2020-01.csv'
                                             AND filename < 'yellow_tripdata_2021-01.csv') AS rows FROM yellow_trips
UNION ALL
SELECT 'green', count(*) FILTER (WHERE filename >= 'green_tripdata_2020-01.csv'
                                  AND filename < 'green_tripdata_2021-01.csv') FROM green_trips
"""

ZERO_FARE_COUNT_SQL = "SELECT count(*) FILTER (WHERE fare_amount = 0) AS trips FROM yellow_trips"

TRIPS_ON_DAY_SQL = """
SELECT count(*) FILTER (WHERE tpep_pickup_datetime >= TIMESTAMP '2020-11-15'
                        AND tpep_pickup_datetime < TIMESTAMP '2020-11-16') AS trips FROM yellow_trips
"""

LONGEST_DURATION_TRIP_SQL = """
WITH h AS (SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
                  (epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600.0 AS trip_hours
           FROM yellow_trips)
SELECT * FROM h WHERE trip_hours = (SELECT max(trip_hours) FROM h)
"""

LEAST_FREQUENT_PICKUP_ZONES_SQL = """
SELECT z.zone, count(*) AS trips FROM yellow_trips y JOIN taxi_zones z ON y.PULocationID = z.locationid
GROUP BY z.zone ORDER BY trips ASC, zone ASC LIMIT 10
"""

FHVHV_BASE_IDS_SQL = """
WITH r AS (SELECT *, substr(dispatching_base_num, 2) AS rest FROM fhvhv_trips),
n AS (SELECT *, CASE WHEN regexp_full_match(rest, '[0-9]+') THEN TRY_CAST(rest AS BIGINT) END AS n FROM r)
SELECT CASE WHEN n IS NOT NULL THEN
         (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
         || lpad(lower(to_hex(n)), CAST(greatest(3, length(to_hex(n))) AS INTEGER), '0') END AS base_id,
       pickup_datetime, dropoff_datetime, PULocationID, DOLocationID
FROM n
"""

FHVHV_LICENSE_TRIPS_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date,
       PULocationID, DOLocationID FROM fhvhv_trips WHERE hvfhs_license_num = 'HV0107'
"""

FHVHV_HOURLY_LICENSE_TRIPS_SQL = """
SELECT hvfhs_license_num, date_trunc('hour', pickup_datetime) AS hour, count(*) AS trips
FROM fhvhv_trips GROUP BY 1, 2
"""

SOURCE_FRESHNESS_SQL = """
WITH m AS (SELECT 'green_trips' AS source, max(lpep_pickup_datetime) AS max_loaded_at FROM green_trips
           UNION ALL SELECT 'yellow_trips', max(tpep_pickup_datetime) FROM yellow_trips),
a AS (SELECT *, (epoch(TIMESTAMP '2021-01-02 00:00:00') - epoch(max_loaded_at)) / 3600.0 AS age_hours FROM m)
SELECT source, max_loaded_at, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

TRIP_DURATION_TRIPS_SQL = f"""
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips
FROM ({_ALIGNED}) WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL GROUP BY 1, 2
"""

DISTINCT_PICKUP_ZONES_EXACT_SQL = f"""
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
       count(DISTINCT PULocationID) AS distinct_zones
FROM ({_ALIGNED}) GROUP BY 1, 2
"""

MONTHLY_FHV_BASE_TRIPS_SQL = """
SELECT dispatching_base_num AS dispatch_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
       count(*) AS trips
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL GROUP BY 1, 2
"""
