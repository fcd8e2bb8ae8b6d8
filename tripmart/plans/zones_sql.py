"""DuckDB reference SQL for the zone reports."""

DAILY_ZONE_DEMAND_SQL = """
WITH pickups AS (
    SELECT PULocationID AS id, CAST(tpep_pickup_datetime AS DATE) AS day FROM yellow_trips
    UNION ALL
    SELECT PULocationID, CAST(lpep_pickup_datetime AS DATE) FROM green_trips
), counts AS (
    SELECT id, day, count(*) AS n FROM pickups GROUP BY id, day
), days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2021-01-01', INTERVAL 1 DAY) AS r(d)
), zones AS (
    SELECT locationid, min(zone) AS zone FROM taxi_zones GROUP BY locationid
), daily AS (
    SELECT z.locationid AS location_id, d.day, z.zone, coalesce(c.n, 0) AS trips
    FROM zones z CROSS JOIN days d LEFT JOIN counts c ON c.id = z.locationid AND c.day = d.day
)
SELECT location_id, day, zone, trips,
       lag(trips, 7) OVER w AS trips_week_before,
       avg(trips) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7_days
FROM daily WINDOW w AS (PARTITION BY location_id ORDER BY day)
"""

ZONE_TRAVEL_TIMES_SQL = """
WITH trips AS (
    SELECT PULocationID AS a, DOLocationID AS b, tpep_pickup_datetime AS t, tpep_dropoff_datetime AS u FROM yellow_trips
    UNION ALL SELECT PULocationID, DOLocationID, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
    UNION ALL SELECT PUlocationID, DOlocationID, pickup_datetime, dropOff_datetime FROM fhv_trips
    UNION ALL SELECT PULocationID, DOLocationID, pickup_datetime, dropoff_datetime FROM fhvhv_trips
), zones AS (
    SELECT locationid, min(zone) AS zone FROM taxi_zones GROUP BY locationid
), timed AS (
    SELECT p.locationid AS pickup_location_id, d.locationid AS dropoff_location_id, p.zone AS pickup_zone,
           d.zone AS dropoff_zone, (epoch_us(u) - epoch_us(t)) / 60e6 AS minutes
    FROM trips JOIN zones p ON a = p.locationid JOIN zones d ON b = d.locationid WHERE u > t
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY minutes) AS place,
           count(*) OVER (PARTITION BY pickup_location_id, dropoff_location_id) AS n
    FROM timed
)
SELECT pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone, count(*) AS trips,
       min(minutes) FILTER (place * 2 >= n) AS median_minutes,
       min(minutes) FILTER (place * 10 >= n * 9) AS p90_minutes
FROM placed GROUP BY ALL
"""

ZONE_COVERAGE_SQL = """
WITH pickups AS (
    SELECT 'yellow' AS service, PULocationID AS id, CAST(tpep_pickup_datetime AS DATE) AS day FROM yellow_trips
    UNION ALL SELECT 'green', PULocationID, CAST(lpep_pickup_datetime AS DATE) FROM green_trips
    UNION ALL SELECT 'fhv', PUlocationID, CAST(pickup_datetime AS DATE) FROM fhv_trips
    UNION ALL SELECT 'fhvhv', PULocationID, CAST(pickup_datetime AS DATE) FROM fhvhv_trips
), known AS (
    SELECT * FROM pickups WHERE id IN (SELECT locationid FROM taxi_zones)
), labelled AS (
    SELECT * FROM known UNION ALL SELECT 'all', id, day FROM known
)
SELECT period_type, CAST(date_trunc(period_type, day) AS DATE) AS period_start, service, count(*) AS trips, count(DISTINCT id) AS zones
FROM labelled CROSS JOIN (VALUES ('day'), ('month'), ('year')) AS p(period_type)
GROUP BY ALL
"""
