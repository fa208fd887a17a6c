-- Track entries of every ok current playlist page, repeats kept (DuckDB reference).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id),
ok AS (
  SELECT * FROM r
  WHERE endpoint = 'playlists' AND resource_id IS NOT NULL AND status BETWEEN 200 AND 299
    AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND len(json_keys(body)) > 0
),
cur AS (
  SELECT resource_id AS playlist_id, body FROM ok
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY requested_at DESC, response_id DESC) = 1
),
pages AS (
  SELECT playlist_id, json_extract(body, '$.items[*]') AS items FROM cur
  WHERE json_type(body, '$.items') = 'ARRAY' AND json_array_length(body, '$.items') > 0
),
entries AS (
  SELECT playlist_id, i AS position, items[i + 1] AS e
  FROM pages, generate_series(0, len(items) - 1) AS g(i)
),
tracks AS (
  SELECT playlist_id, position, json_extract(e, '$.item') AS it FROM entries
  WHERE json_type(e, '$.item') = 'OBJECT'
)
SELECT playlist_id, CAST(position AS INTEGER) AS position,
  CASE WHEN json_type(it, '$.id') = 'VARCHAR' THEN json_extract_string(it, '$.id') END AS track_id,
  CASE WHEN json_type(it, '$.name') = 'VARCHAR' THEN json_extract_string(it, '$.name') END AS track_name,
  CASE WHEN json_type(it, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(it, '$.duration_ms') AS BIGINT) END AS duration_ms,
  CASE WHEN json_type(it, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(it, '$.popularity') AS BIGINT) END AS popularity,
  CASE WHEN json_type(it, '$.track_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(it, '$.track_number') AS BIGINT) END AS track_number,
  CASE WHEN json_type(it, '$.album.id') = 'VARCHAR' THEN json_extract_string(it, '$.album.id') END AS album_id,
  CASE WHEN json_type(it, '$.artists') = 'ARRAY' THEN json_array_length(it, '$.artists') END AS artist_count
FROM tracks
