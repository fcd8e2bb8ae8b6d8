"""Reference SQL (DuckDB) for the API loads, over the recorded raw responses."""

_RECORD = ('[{"vendor_name":"VARCHAR","pickup_at":"VARCHAR","dropoff_at":"VARCHAR","passengers":"BIGINT",'
           '"distance":"DOUBLE","pickup_lon":"DOUBLE","pickup_lat":"DOUBLE","dropoff_lon":"DOUBLE",'
           '"dropoff_lat":"DOUBLE","rate_code":"VARCHAR","payment":"VARCHAR","fare":"DOUBLE",'
           '"surcharge":"DOUBLE","mta_tax":"DOUBLE","tip":"DOUBLE","tolls":"DOUBLE","total":"DOUBLE"}]')

API_TRIPS_LOAD_SQL = f"""
WITH ok AS (
  SELECT endpoint, page, body,
         row_number() OVER (PARTITION BY endpoint, page ORDER BY fetched_at, body) AS rn
  FROM trip_pages WHERE status = 200 AND body IS NOT NULL AND page >= 1),
f AS (SELECT endpoint, page, body FROM ok WHERE rn = 1),
stops AS (
  SELECT endpoint, min(p) AS stop_page FROM (
    SELECT a.endpoint, a.page + 1 AS p FROM f a
    WHERE NOT EXISTS (SELECT 1 FROM f b WHERE b.endpoint = a.endpoint AND b.page = a.page + 1)
    UNION ALL
    SELECT DISTINCT a.endpoint, 1 FROM f a
    WHERE NOT EXISTS (SELECT 1 FROM f b WHERE b.endpoint = a.endpoint AND b.page = 1)
    UNION ALL
    SELECT endpoint, page FROM f WHERE regexp_full_match(body, '\\s*\\[\\s*\\]\\s*')
  ) GROUP BY endpoint),
taken AS (SELECT f.* FROM f LEFT JOIN stops USING (endpoint) WHERE stop_page IS NULL OR page < stop_page),
recs AS (SELECT endpoint, page, unnest(from_json(body, '{_RECORD}')) AS r FROM taken)
SELECT endpoint, CAST(page AS INTEGER) AS page, r.vendor_name,
       TRY_CAST(r.pickup_at AS TIMESTAMP) AS pickup_at, TRY_CAST(r.dropoff_at AS TIMESTAMP) AS dropoff_at,
       r.passengers, r.distance, r.pickup_lon, r.pickup_lat, r.dropoff_lon, r.dropoff_lat, r.rate_code,
       r.payment, r.fare, r.surcharge, r.mta_tax, r.tip, r.tolls, r.total
FROM recs
"""

API_LOAD_CONFIRMATION_SQL = f"""
SELECT endpoint, count(*) AS records, count(DISTINCT page) AS pages FROM ({API_TRIPS_LOAD_SQL}) GROUP BY endpoint
"""

API_TRIP_DATE_RANGE_SQL = f"""
SELECT CAST(min(pickup_at) AS DATE) AS first_date, CAST(max(dropoff_at) AS DATE) AS last_date
FROM ({API_TRIPS_LOAD_SQL})
"""

API_CREDIT_CARD_SHARE_SQL = f"""
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE lower(trim(payment)) = 'credit') / count(*) END AS share_pct
FROM ({API_TRIPS_LOAD_SQL})
"""

API_TOTAL_TIPS_SQL = f"SELECT sum(tip) AS total_tips FROM ({API_TRIPS_LOAD_SQL})"

BOOK_RECORDS_LOAD_SQL = """
WITH k AS (SELECT request_id, body, unnest(json_keys(body)) AS book_key FROM book_batches),
v AS (SELECT request_id, book_key, json_extract(body, '$."' || book_key || '"') AS b FROM k)
SELECT request_id, book_key, json_extract_string(b, '$.title') AS title,
       json_extract_string(b, '$.publish_date') AS publish_date,
       CAST(json_extract(b, '$.number_of_pages') AS BIGINT) AS number_of_pages,
       list_transform(from_json(json_extract(b, '$.authors'), '[{"name":"VARCHAR"}]'), lambda x: x.name) AS authors,
       list_transform(from_json(json_extract(b, '$.publishers'), '[{"name":"VARCHAR"}]'), lambda x: x.name) AS publishers,
       list_transform(from_json(json_extract(b, '$.subjects'), '[{"name":"VARCHAR"}]'), lambda x: x.name) AS subjects
FROM v
"""

BOOK_CATALOGUE_SQL = f"""
WITH asked AS (
    SELECT DISTINCT request_id, trim(k) AS book_key FROM (SELECT request_id, unnest(string_split(bibkeys, ',')) AS k FROM book_batches)
    WHERE trim(k) <> ''
), latest AS (
    SELECT r.*, b.requested_at, row_number() OVER (PARTITION BY book_key ORDER BY b.requested_at DESC, request_id DESC) AS rn
    FROM ({BOOK_RECORDS_LOAD_SQL}) r JOIN (SELECT DISTINCT request_id, requested_at FROM book_batches) b USING (request_id)
)
SELECT a.book_key, count(*) AS times_requested, any_value(l.request_id) IS NOT NULL AS found, any_value(l.requested_at) AS last_found_at,
       any_value(l.title) AS title, any_value(l.authors) AS authors,
       CAST(nullif(regexp_extract(any_value(l.publish_date), '[0-9]{{4}}'), '') AS INTEGER) AS publication_year
FROM asked a LEFT JOIN latest l ON l.book_key = a.book_key AND l.rn = 1 GROUP BY a.book_key
"""

PLAYER_PROFILES_LOAD_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC, body ASC) AS rn
  FROM player_profiles WHERE body IS NOT NULL)
SELECT player_id, username, json_extract_string(body, '$.name') AS name,
       json_extract_string(body, '$.country') AS country,
       CAST(json_extract(body, '$.followers') AS BIGINT) AS followers,
       to_timestamp(CAST(json_extract(body, '$.joined') AS BIGINT)) AS joined,
       json_extract_string(body, '$.status') AS status, fetched_at
FROM f WHERE rn = 1
"""

PLAYER_STATS_SQL = f"""
SELECT name, count(*) AS player_count FROM ({PLAYER_PROFILES_LOAD_SQL}) GROUP BY name
"""

PLAYER_STATS_CHECKS_SQL = f"""
WITH s AS ({PLAYER_STATS_SQL}),
r AS (
  SELECT 'not_null' AS check_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS failures FROM s
  UNION ALL SELECT 'unique', 'name', (SELECT count(*) FROM (SELECT name FROM s WHERE name IS NOT NULL
                                                            GROUP BY name HAVING count(*) > 1))
  UNION ALL SELECT 'not_null', 'player_count', count(*) FILTER (WHERE player_count IS NULL) FROM s
  UNION ALL SELECT 'positive', 'player_count', count(*) FILTER (WHERE player_count <= 0) FROM s
  UNION ALL SELECT 'row_count_above_threshold', '*', CASE WHEN count(*) > 1 THEN 0 ELSE 1 END FROM s)
SELECT check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
"""
