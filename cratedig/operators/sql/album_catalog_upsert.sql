-- Newest successful version of every album (DuckDB reference).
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
adocs AS (
  SELECT resource_id, body, CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS album_id, CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS album_name,
    CASE WHEN json_type(body, '$.type') = 'VARCHAR' THEN json_extract_string(body, '$.type') END AS type, CASE WHEN json_type(body, '$.album_type') = 'VARCHAR' THEN json_extract_string(body, '$.album_type') END AS album_type,
    CASE WHEN json_type(body, '$.release_date') = 'VARCHAR' THEN json_extract_string(body, '$.release_date') END AS release_date, CASE WHEN json_type(body, '$.total_tracks') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.total_tracks') AS BIGINT) END AS total_tracks,
    CASE WHEN json_type(body, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.popularity') AS BIGINT) END AS popularity, CASE WHEN json_type(body, '$.artists') = 'ARRAY' AND json_type(body, '$.artists[0].name') = 'VARCHAR' THEN json_extract_string(body, '$.artists[0].name') END AS main_artist_name,
    CASE WHEN json_type(body, '$.tracks.items') = 'ARRAY' THEN json_array_length(body, '$.tracks.items') END AS listed_tracks, CASE WHEN json_type(body, '$.tracks.next') = 'VARCHAR' THEN json_extract_string(body, '$.tracks.next') END AS next_page
  FROM cur WHERE endpoint = 'albums'
),
album_tracks AS (
  SELECT album_id, album_name, release_date, type, main_artist_name AS artist_name,
    CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS track_id, popularity
  FROM (SELECT *, json_extract(body, '$.tracks.items[*]') AS items FROM adocs
        WHERE json_type(body, '$.tracks.items') = 'ARRAY') a, unnest(a.items) AS u(e)
),
vers AS (SELECT endpoint, resource_id, count(*) AS versions FROM l
  WHERE outcome = 'ok' AND resource_id IS NOT NULL GROUP BY ALL)
SELECT a.resource_id, a.album_id, a.album_name, a.album_type, a.release_date, a.total_tracks, a.popularity,
  a.main_artist_name, a.listed_tracks, c.response_id AS version_response_id, c.requested_at AS version_requested_at, v.versions
FROM adocs a JOIN cur c ON c.endpoint = 'albums' AND c.resource_id = a.resource_id
JOIN vers v ON v.endpoint = 'albums' AND v.resource_id = a.resource_id
