-- One verdict per requested playlist (DuckDB reference).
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
  SELECT playlist_id, json_type(body, '$.items') AS kind,
    CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_array_length(body, '$.items') END AS entries,
    CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN
      (SELECT count(*) FROM unnest(json_extract(body, '$.items[*]')) AS t(e)
       WHERE json_type(e, '$.item') = 'OBJECT') END AS usable
  FROM cur
),
requested AS (
  SELECT DISTINCT resource_id AS playlist_id FROM r
  WHERE endpoint = 'playlists' AND resource_id IS NOT NULL
)
SELECT q.playlist_id,
  CASE
    WHEN p.playlist_id IS NULL THEN 'fetch_failed'
    WHEN p.kind IS NULL THEN 'missing_items'
    WHEN p.kind = 'NULL' THEN 'null_items'
    WHEN p.kind <> 'ARRAY' THEN 'not_array'
    WHEN p.entries = 0 THEN 'empty_items'
    WHEN p.usable = 0 THEN 'no_tracks'
    ELSE 'ok'
  END AS verdict,
  p.entries, p.usable
FROM requested q LEFT JOIN pages p USING (playlist_id)
