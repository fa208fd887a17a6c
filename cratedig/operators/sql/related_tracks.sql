-- The five tracks that share most playlists with each track (DuckDB reference).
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
),
m AS (
  SELECT DISTINCT playlist_id, json_extract_string(it, '$.id') AS track_id FROM tracks WHERE json_type(it, '$.id') = 'VARCHAR'
),
n AS (SELECT track_id, count(*) AS playlists FROM m GROUP BY track_id),
pairs AS (
  SELECT a.track_id, b.track_id AS related_track_id, count(*) AS shared
  FROM m AS a JOIN m AS b ON a.playlist_id = b.playlist_id AND a.track_id <> b.track_id GROUP BY ALL
),
scored AS (
  SELECT p.*, shared / (x.playlists + y.playlists - shared) AS jaccard
  FROM pairs AS p JOIN n AS x ON x.track_id = p.track_id JOIN n AS y ON y.track_id = p.related_track_id
)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY jaccard DESC, shared DESC, related_track_id)::INTEGER AS rank,
  related_track_id, shared, jaccard
FROM scored QUALIFY rank <= 5
