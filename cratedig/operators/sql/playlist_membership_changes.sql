-- Tracks added or removed between playlist snapshots (DuckDB reference).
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
okv AS (
  SELECT resource_id, endpoint, response_id, requested_at, body FROM l
  WHERE outcome = 'ok' AND resource_id IS NOT NULL
)
, snaps AS (
  SELECT resource_id AS playlist_id, response_id, requested_at, json_extract(body, '$.items[*]') AS items FROM okv
  WHERE endpoint = 'playlists' AND json_type(body, '$.items') = 'ARRAY'
),
members AS (
  SELECT DISTINCT playlist_id, response_id, json_extract_string(e, '$.item.id') AS track_id
  FROM snaps, unnest(items) AS u(e) WHERE json_type(e, '$.item') = 'OBJECT' AND json_type(e, '$.item.id') = 'VARCHAR'
),
good AS (
  SELECT s.playlist_id, s.response_id, s.requested_at FROM snaps s
  WHERE EXISTS (SELECT 1 FROM unnest(s.items) AS u(e) WHERE json_type(e, '$.item') = 'OBJECT')
),
pairs AS (
  SELECT playlist_id, lag(response_id) OVER w AS from_id, response_id AS to_id, requested_at AS to_at
  FROM good WINDOW w AS (PARTITION BY playlist_id ORDER BY requested_at, response_id)
)
SELECT p.playlist_id, p.from_id AS from_response_id, p.to_id AS to_response_id, p.to_at AS to_requested_at, m.track_id, 'added' AS change
FROM pairs p JOIN members m ON m.playlist_id = p.playlist_id AND m.response_id = p.to_id
WHERE p.from_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members o WHERE o.response_id = p.from_id AND o.track_id = m.track_id)
UNION ALL
SELECT p.playlist_id, p.from_id, p.to_id, p.to_at, m.track_id, 'removed'
FROM pairs p JOIN members m ON m.playlist_id = p.playlist_id AND m.response_id = p.from_id
WHERE p.from_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members o WHERE o.response_id = p.to_id AND o.track_id = m.track_id)
