"""Reference SQL (DuckDB) for the profile fetches and their history."""

_OBJECT = "coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)"

PLAYER_PROFILES_FETCH_SQL = f"""
WITH answers AS (
  SELECT *, {_OBJECT} AS found, coalesce(status = 404, false) AS gone FROM profile_fetches WHERE attempt BETWEEN 1 AND 4
  QUALIFY row_number() OVER (PARTITION BY run, player_id, attempt ORDER BY fetch_id) = 1),
sent AS (
  SELECT p.run, p.player_id, coalesce(min(a.attempt) FILTER (WHERE found OR gone), 4) AS attempts
  FROM (SELECT DISTINCT run, player_id FROM profile_fetches) p LEFT JOIN answers a USING (run, player_id)
  GROUP BY ALL)
SELECT s.run, s.player_id, CASE WHEN found THEN 'loaded' WHEN gone THEN 'not_found' ELSE 'failed' END AS outcome,
       CAST(s.attempts AS INTEGER) AS attempts, a.status AS last_status,
       CASE WHEN found THEN body ->> '$.name' END AS name, CASE WHEN found THEN body ->> '$.country' END AS country,
       CASE WHEN found THEN CAST(body ->> '$.followers' AS BIGINT) END AS followers,
       CASE WHEN found THEN body ->> '$.status' END AS profile_status
FROM sent s LEFT JOIN answers a ON a.run = s.run AND a.player_id = s.player_id AND a.attempt = s.attempts
"""

PLAYER_PROFILE_HISTORY_SQL = f"""
WITH seen AS (
  SELECT player_id, fetched_at, status = 404 AS gone, CASE WHEN status = 200 THEN body END AS b
  FROM profile_fetches WHERE {_OBJECT} OR status = 404
  QUALIFY row_number() OVER (PARTITION BY player_id, fetched_at ORDER BY fetch_id DESC) = 1),
named AS (SELECT player_id, fetched_at, gone, b ->> '$.name' AS name, b ->> '$.country' AS country, b ->> '$.status' AS status FROM seen),
marked AS (
  SELECT *, row_number() OVER w = 1 OR gone IS DISTINCT FROM lag(gone) OVER w OR name IS DISTINCT FROM lag(name) OVER w
         OR country IS DISTINCT FROM lag(country) OVER w OR status IS DISTINCT FROM lag(status) OVER w AS starts
  FROM named WINDOW w AS (PARTITION BY player_id ORDER BY fetched_at)),
periods AS (SELECT *, lead(fetched_at) OVER (PARTITION BY player_id ORDER BY fetched_at) AS valid_to FROM marked WHERE starts)
SELECT player_id, fetched_at AS valid_from, valid_to, valid_to IS NULL AS is_current, name, country, status FROM periods WHERE NOT gone
"""
