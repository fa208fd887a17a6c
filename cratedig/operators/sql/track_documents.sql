-- Typed rows of current track documents; a value of another JSON type is NULL (DuckDB reference).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id),
ok AS (
  SELECT * FROM r
  WHERE endpoint = 'tracks' AND resource_id IS NOT NULL AND status BETWEEN 200 AND 299
    AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND len(json_keys(body)) > 0
),
cur AS (
  SELECT * FROM ok
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT resource_id,
  CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS track_id,
  CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS track_name,
  CASE WHEN json_type(body, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.duration_ms') AS BIGINT) END AS duration_ms,
  CASE WHEN json_type(body, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.popularity') AS BIGINT) END AS popularity,
  CASE WHEN json_type(body, '$.track_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.track_number') AS BIGINT) END AS track_number,
  CASE WHEN json_type(body, '$.explicit') = 'BOOLEAN' THEN CAST(json_extract(body, '$.explicit') AS BOOLEAN) END AS explicit,
  CASE WHEN json_type(body, '$.album.id') = 'VARCHAR' THEN json_extract_string(body, '$.album.id') END AS album_id,
  CASE WHEN json_type(body, '$.album.name') = 'VARCHAR' THEN json_extract_string(body, '$.album.name') END AS album_name,
  CASE WHEN json_type(body, '$.artists') = 'ARRAY' AND json_type(body, '$.artists[0].name') = 'VARCHAR'
       THEN json_extract_string(body, '$.artists[0].name') END AS main_artist_name,
  CASE WHEN json_type(body, '$.artists') = 'ARRAY' THEN json_array_length(body, '$.artists') END AS artist_count
FROM cur
