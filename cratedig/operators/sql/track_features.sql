-- Playlists expanded to their albums' tracks, joined to track documents, with release year (DuckDB reference).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id),
ok AS (
  SELECT * FROM r
  WHERE resource_id IS NOT NULL AND status BETWEEN 200 AND 299
    AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND len(json_keys(body)) > 0
),
cur AS (
  SELECT * FROM ok
  QUALIFY row_number() OVER (PARTITION BY endpoint, resource_id ORDER BY requested_at DESC, response_id DESC) = 1
),
pages AS (
  SELECT resource_id AS playlist_id, json_extract(body, '$.items[*]') AS items FROM cur
  WHERE endpoint = 'playlists' AND json_type(body, '$.items') = 'ARRAY'
    AND json_array_length(body, '$.items') > 0
),
entries AS (
  SELECT playlist_id, json_extract(e, '$.item') AS it
  FROM pages, unnest(items) AS u(e)
  WHERE json_type(e, '$.item') = 'OBJECT'
),
album_ids AS (
  SELECT DISTINCT playlist_id, json_extract_string(it, '$.album.id') AS album_id FROM entries
  WHERE json_type(it, '$.album.id') = 'VARCHAR'
),
albums AS (
  SELECT body, json_extract(body, '$.tracks.items[*]') AS items FROM cur
  WHERE endpoint = 'albums' AND json_type(body, '$.tracks.items') = 'ARRAY'
),
album_tracks AS (
  SELECT DISTINCT
    CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS album_id,
    CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS album_name,
    CASE WHEN json_type(body, '$.release_date') = 'VARCHAR' THEN json_extract_string(body, '$.release_date') END AS release_date,
    CASE WHEN json_type(body, '$.type') = 'VARCHAR' THEN json_extract_string(body, '$.type') END AS type,
    CASE WHEN json_type(body, '$.artists') = 'ARRAY' AND json_type(body, '$.artists[0].name') = 'VARCHAR'
         THEN json_extract_string(body, '$.artists[0].name') END AS artist_name,
    CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS track_id,
    CASE WHEN json_type(body, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.popularity') AS BIGINT) END AS popularity
  FROM albums, unnest(items) AS u(e)
),
expanded AS (
  SELECT a.playlist_id, t.* FROM album_ids a JOIN album_tracks t USING (album_id)
),
docs AS (
  SELECT
    json_extract_string(body, '$.id') AS track_id,
    CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS track_name,
    CASE WHEN json_type(body, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.duration_ms') AS BIGINT) END AS duration_ms,
    CASE WHEN json_type(body, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.popularity') AS BIGINT) END AS popularity,
    CASE WHEN json_type(body, '$.track_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.track_number') AS BIGINT) END AS track_number
  FROM cur WHERE endpoint = 'tracks' AND json_type(body, '$.id') = 'VARCHAR'
),
details AS (
  SELECT x.playlist_id, x.album_name, x.release_date, x.artist_name, x.track_id, d.track_name,
         d.duration_ms / 1000.0 AS duration_seconds, d.popularity, d.track_number
  FROM expanded x JOIN docs d ON x.track_id = d.track_id
)
SELECT playlist_id, track_id, track_name, artist_name, album_name, release_date, duration_seconds,
  popularity, track_number,
  CASE
    WHEN release_date IS NULL OR left(release_date, 4) = '0000' THEN NULL
    WHEN regexp_full_match(release_date, '[0-9]{4}') THEN CAST(release_date AS INTEGER)
    WHEN regexp_full_match(release_date, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(left(release_date, 4) AS INTEGER)
    WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL
         AND strftime(try_strptime(release_date, '%Y-%m-%d'), '%Y-%m-%d') = release_date
      THEN CAST(left(release_date, 4) AS INTEGER)
  END AS release_year
FROM details
