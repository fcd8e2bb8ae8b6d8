"""DuckDB reference SQL for the fleet reports."""

from tripmart.plans.interval_sql import STAGED_TRIPS_SQL
from tripmart.plans.star_sql import FCT_TRIPS_SQL
from tripmart.plans.zones_sql import DAILY_ZONE_DEMAND_SQL

PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS MATERIALIZED (
    SELECT service_type, pickup_datetime AS a, dropoff_datetime AS b FROM ({FCT_TRIPS_SQL})
    WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR
), days AS (
    SELECT service_type, CAST(a AS DATE) AS day, a, b FROM trips
    UNION ALL
    SELECT service_type, CAST(a AS DATE) + 1, CAST(a AS DATE) + INTERVAL 1 DAY, b FROM trips WHERE b > CAST(a AS DATE) + INTERVAL 1 DAY
), moments AS (
    SELECT m.service_type, CAST(m.day AS DATE) AS day, m.a AS moment,
           (SELECT count(*) FROM days d WHERE d.service_type = m.service_type AND d.day = m.day AND d.a <= m.a AND d.b > m.a) AS n
    FROM (SELECT DISTINCT service_type, day, a FROM days) m
)
SELECT service_type, day, max(n) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_at FROM moments GROUP BY ALL
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH f AS MATERIALIZED (
    SELECT service_type, vendor_id, pickup_datetime, pickup_location_id, total_amount FROM ({FCT_TRIPS_SQL})
    WHERE pickup_datetime >= '2019-01-01' AND pickup_datetime < '2021-01-01'
), s AS MATERIALIZED (
    SELECT CASE taxi_type WHEN 'green' THEN 'Green' ELSE 'Yellow' END AS service_type, vendor_id, pickup_datetime, pickup_location_id,
           total_amount
    FROM ({STAGED_TRIPS_SQL})
), sides AS (
    SELECT service_type, pickup_datetime, 'fact' AS side, total_amount, NOT EXISTS (
        SELECT 1 FROM s WHERE s.service_type = f.service_type AND s.vendor_id = f.vendor_id AND s.pickup_datetime = f.pickup_datetime
        AND s.pickup_location_id IS NOT DISTINCT FROM f.pickup_location_id) AS alone FROM f
    UNION ALL
    SELECT service_type, pickup_datetime, 'staged', total_amount, NOT EXISTS (
        SELECT 1 FROM f WHERE s.service_type = f.service_type AND s.vendor_id = f.vendor_id AND s.pickup_datetime = f.pickup_datetime
        AND s.pickup_location_id IS NOT DISTINCT FROM f.pickup_location_id) FROM s
)
SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date,
       count(*) FILTER (side = 'fact') AS fact_trips, coalesce(sum(total_amount) FILTER (side = 'fact'), 0) AS fact_revenue,
       count(*) FILTER (side = 'staged') AS staged_trips, coalesce(sum(total_amount) FILTER (side = 'staged'), 0) AS staged_revenue,
       count(*) FILTER (side = 'fact' AND alone) AS fact_only_trips,
       coalesce(sum(total_amount) FILTER (side = 'fact' AND alone), 0) AS fact_only_revenue,
       count(*) FILTER (side = 'staged' AND alone) AS staged_only_trips,
       coalesce(sum(total_amount) FILTER (side = 'staged' AND alone), 0) AS staged_only_revenue
FROM sides GROUP BY 1, 2
"""

ZONE_DEMAND_FORECAST_SQL = f"""
WITH d AS MATERIALIZED ({DAILY_ZONE_DEMAND_SQL})
SELECT location_id, day, trips,
       (SELECT avg(p.trips) FROM d p WHERE p.location_id = d.location_id AND dayofweek(p.day) = dayofweek(d.day)
        AND p.day >= DATE '2020-10-06' AND p.day < DATE '2020-12-01') AS predicted_trips
FROM d WHERE day >= DATE '2020-12-01' AND day < DATE '2020-12-29'
"""
