-- References between the catalog's tables, and how many find no parent (DuckDB reference).
WITH docs AS (SELECT * FROM {batch_documents}),
entries AS (SELECT * FROM {playlist_tracks}),
albums AS (SELECT * FROM {album_documents}),
tracks AS (SELECT * FROM {track_documents}),
listed AS (SELECT * FROM {album_tracks}),
credited AS (
  SELECT endpoint, resource_id, unnest(json_extract(body, '$.artists[*]')) AS a FROM docs
  WHERE endpoint IN ('albums', 'tracks') AND json_type(body, '$.artists') = 'ARRAY'
  UNION ALL
  SELECT endpoint, resource_id, unnest(json_extract(e, '$.item.artists[*]')) FROM (
    SELECT endpoint, resource_id, unnest(json_extract(body, '$.items[*]')) AS e FROM docs
    WHERE endpoint = 'playlists' AND json_type(body, '$.items') = 'ARRAY')
  WHERE json_type(e, '$.item.artists') = 'ARRAY'
),
artists AS (SELECT DISTINCT json_extract_string(a, '$.id') AS artist_id FROM credited WHERE json_type(a, '$.id') = 'VARCHAR' AND json_type(a, '$.name') = 'VARCHAR'),
track_artists AS (SELECT DISTINCT resource_id, json_extract_string(a, '$.id') AS artist_id FROM credited WHERE endpoint = 'tracks' AND json_type(a, '$.id') = 'VARCHAR'),
found AS (
  SELECT 'playlist_entries' AS child_table, 'track_id' AS child_column, track_id AS id, track_id IN (SELECT resource_id FROM tracks) AS held FROM entries
  UNION ALL SELECT 'playlist_entries', 'album_id', album_id, album_id IN (SELECT resource_id FROM albums) FROM entries
  UNION ALL SELECT 'album_entries', 'track_id', track_id, track_id IN (SELECT resource_id FROM tracks) FROM listed
  UNION ALL SELECT 'album_entries', 'album_id', album_id, album_id IN (SELECT resource_id FROM albums) FROM listed
  UNION ALL SELECT 'tracks', 'album_id', album_id, album_id IN (SELECT resource_id FROM albums) FROM tracks
  UNION ALL SELECT 'track_artists', 'artist_id', artist_id, artist_id IN (SELECT artist_id FROM artists) FROM track_artists
),
reference(child_table, child_column, parent_table) AS (VALUES
  ('playlist_entries', 'track_id', 'tracks'), ('playlist_entries', 'album_id', 'albums'), ('album_entries', 'track_id', 'tracks'),
  ('album_entries', 'album_id', 'albums'), ('tracks', 'album_id', 'albums'), ('track_artists', 'artist_id', 'artists'))
SELECT r.child_table, r.child_column, parent_table, count(f.child_table) AS child_rows,
  count(f.child_table) - count(id) AS null_refs, count_if(id IS NOT NULL AND NOT held) AS orphans
FROM reference AS r LEFT JOIN found AS f ON f.child_table = r.child_table AND f.child_column = r.child_column
GROUP BY ALL
