-- Entries and playlists per main artist (DuckDB reference).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id),
l AS (SELECT *, CASE
    WHEN status IS NULL THEN 'io_error'
    WHEN status = 429 THEN 'rate_limited'
    WHEN status < 200 OR status > 299 THEN 'http_error'
    WHEN body IS NULL OR trim(body, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
    WHEN NOT json_valid(body) THEN 'malformed'
    WHEN json_type(body) = 'OBJECT' THEN CASE WHEN len(json_keys(body)) = 0 THEN 'empty' ELSE 'ok' END
    WHEN json_type(body) = 'ARRAY' THEN CASE WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'malformed' END
    ELSE 'empty' END AS outcome FROM r),
cur AS (
  SELECT * FROM l WHERE outcome = 'ok' AND resource_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY endpoint, resource_id ORDER BY requested_at DESC, response_id DESC) = 1
),
pages AS (
  SELECT resource_id AS playlist_id, body, json_extract(body, '$.items[*]') AS items FROM cur
  WHERE endpoint = 'playlists' AND json_type(body, '$.items') = 'ARRAY'
),
pentries AS (
  SELECT playlist_id, CAST(i AS INTEGER) AS position, items[i + 1] AS e
  FROM pages, generate_series(0, len(items) - 1) AS g(i)
),
entries AS (
  SELECT playlist_id, position, json_extract(e, '$.item') AS it FROM pentries
  WHERE json_type(e, '$.item') = 'OBJECT'
),
okp AS (SELECT DISTINCT playlist_id FROM entries),
pt AS (
  SELECT playlist_id, position, CASE WHEN json_type(it, '$.id') = 'VARCHAR' THEN json_extract_string(it, '$.id') END AS track_id, CASE WHEN json_type(it, '$.album.id') = 'VARCHAR' THEN json_extract_string(it, '$.album.id') END AS album_id,
    CASE WHEN json_type(it, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(it, '$.duration_ms') AS BIGINT) END AS duration_ms, CASE WHEN json_type(it, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(it, '$.popularity') AS BIGINT) END AS popularity,
    CASE WHEN json_type(it, '$.artists') = 'ARRAY' AND json_type(it, '$.artists[0].name') = 'VARCHAR' THEN json_extract_string(it, '$.artists[0].name') END AS main_artist_name
  FROM entries
)
SELECT main_artist_name, count(*) AS entries, count(DISTINCT playlist_id) AS playlists FROM pt GROUP BY 1
