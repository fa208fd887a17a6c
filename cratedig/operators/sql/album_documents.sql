-- Typed rows of current album documents; a value of another JSON type is NULL (DuckDB reference).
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
)
SELECT resource_id,
  CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS album_id,
  CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS album_name,
  CASE WHEN json_type(body, '$.type') = 'VARCHAR' THEN json_extract_string(body, '$.type') END AS type,
  CASE WHEN json_type(body, '$.album_type') = 'VARCHAR' THEN json_extract_string(body, '$.album_type') END AS album_type,
  CASE WHEN json_type(body, '$.release_date') = 'VARCHAR' THEN json_extract_string(body, '$.release_date') END AS release_date,
  CASE WHEN json_type(body, '$.total_tracks') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.total_tracks') AS BIGINT) END AS total_tracks,
  CASE WHEN json_type(body, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.popularity') AS BIGINT) END AS popularity,
  CASE WHEN json_type(body, '$.artists') = 'ARRAY' AND json_type(body, '$.artists[0].name') = 'VARCHAR'
       THEN json_extract_string(body, '$.artists[0].name') END AS main_artist_name,
  CASE WHEN json_type(body, '$.artists') = 'ARRAY' THEN json_array_length(body, '$.artists') END AS artist_count,
  CASE WHEN json_type(body, '$.tracks.items') = 'ARRAY' THEN json_array_length(body, '$.tracks.items') END AS listed_tracks,
  CASE WHEN json_type(body, '$.tracks.next') = 'VARCHAR' THEN json_extract_string(body, '$.tracks.next') END AS next_page
FROM cur
