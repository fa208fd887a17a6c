-- One row per track listed in each current album document (DuckDB reference).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id),
ok AS (
  SELECT * FROM r
  WHERE endpoint = 'albums' AND resource_id IS NOT NULL AND status BETWEEN 200 AND 299
    AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND len(json_keys(body)) > 0
),
cur AS (
  SELECT * FROM ok
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY requested_at DESC, response_id DESC) = 1
),
listed AS (
  SELECT body, json_extract(body, '$.tracks.items[*]') AS items FROM cur
  WHERE json_type(body, '$.tracks.items') = 'ARRAY'
)
SELECT
  CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS album_id,
  CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS album_name,
  CASE WHEN json_type(body, '$.release_date') = 'VARCHAR' THEN json_extract_string(body, '$.release_date') END AS release_date,
  CASE WHEN json_type(body, '$.type') = 'VARCHAR' THEN json_extract_string(body, '$.type') END AS type,
  CASE WHEN json_type(body, '$.artists') = 'ARRAY' AND json_type(body, '$.artists[0].name') = 'VARCHAR'
       THEN json_extract_string(body, '$.artists[0].name') END AS artist_name,
  CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS track_id,
  CASE WHEN json_type(body, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.popularity') AS BIGINT) END AS popularity
FROM listed, unnest(items) AS u(e)
