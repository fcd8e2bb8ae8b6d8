"""Reference SQL (DuckDB) for the layout jobs: what the copies and rewrites hold."""

EVEN_FILE_REWRITE_SQL = """
SELECT hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime,
       PULocationID, DOLocationID, SR_Flag, filename FROM fhvhv_trips
"""

DATASET_COPY_SQL = """
SELECT 'yellow_trips' AS dataset, count(*) AS rows_copied FROM yellow_trips
UNION ALL SELECT 'green_trips', count(*) FROM green_trips
UNION ALL SELECT 'fhv_trips', count(*) FROM fhv_trips
UNION ALL SELECT 'fhvhv_trips', count(*) FROM fhvhv_trips
"""

DISTINCT_PICKUP_LOCATION_COUNT_SQL = """
WITH c AS (SELECT count(DISTINCT PULocationID) AS distinct_locations, count(*) AS total_rows FROM yellow_trips)
SELECT 'external' AS access_path, distinct_locations, total_rows FROM c
UNION ALL SELECT 'managed', distinct_locations, total_rows FROM c
"""

DROPOFF_PARTITIONED_VENDORS_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2020-03-01' AND TIMESTAMP '2020-03-15'
"""
