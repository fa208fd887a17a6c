-- Mean popularity per album (DuckDB reference).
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
tdocs AS (
  SELECT resource_id, body, CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS track_id, CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS track_name,
    CASE WHEN json_type(body, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.duration_ms') AS BIGINT) END AS duration_ms, CASE WHEN json_type(body, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.popularity') AS BIGINT) END AS popularity,
    CASE WHEN json_type(body, '$.track_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.track_number') AS BIGINT) END AS track_number, CASE WHEN json_type(body, '$.album.id') = 'VARCHAR' THEN json_extract_string(body, '$.album.id') END AS album_id
  FROM cur WHERE endpoint = 'tracks'
),
album_ids AS (
  SELECT DISTINCT playlist_id, CASE WHEN json_type(it, '$.album.id') = 'VARCHAR' THEN json_extract_string(it, '$.album.id') END AS album_id FROM entries
  WHERE json_type(it, '$.album.id') = 'VARCHAR'
),
expanded AS (
  SELECT DISTINCT a.playlist_id, t.album_id, t.album_name, t.release_date, t.type, t.artist_name,
    t.track_id, t.popularity
  FROM album_ids a JOIN album_tracks t USING (album_id)
),
needed AS (SELECT DISTINCT track_id FROM expanded WHERE track_id IS NOT NULL),
lookup AS (
  SELECT resource_id, track_id, track_name, duration_ms, popularity, track_number, album_id
  FROM tdocs WHERE track_id IN (SELECT track_id FROM needed)
),
details AS (
  SELECT x.playlist_id, x.album_name, x.release_date, x.artist_name, x.track_id, d.track_name,
    d.duration_ms / 1000.0 AS duration_seconds, d.popularity, d.track_number
  FROM expanded x JOIN lookup d ON x.track_id = d.track_id
),
g AS (SELECT DISTINCT album_id, album_name, release_date, type, artist_name, track_id, popularity FROM expanded)
SELECT album_id, album_name, avg(popularity) AS avg_popularity FROM g GROUP BY album_id, album_name
