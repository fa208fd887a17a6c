-- Per crawl: submitted, requested, answered, usable (DuckDB reference).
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
s AS (SELECT *, trim(playlist_ref, ' ' || chr(9)) AS ref FROM playlist_submissions),
p AS (
  SELECT *, CASE
      WHEN regexp_full_match(ref, '[0-9A-Za-z]{22}') THEN ref
      WHEN regexp_full_match(ref, 'catalog:playlist:[0-9A-Za-z]{22}') THEN substr(ref, 18)
      WHEN regexp_full_match(ref, 'https://open\.musiccat\.example/playlist/[0-9A-Za-z]{22}(\?.*)?', 's')
        THEN substr(ref, 40, 22)
    END AS pid
  FROM s
),
v AS (
  SELECT submission_id, crawl_id, submitted_at, submitted_by,
    CASE WHEN playlist_ref IS NOT NULL AND ref <> '' THEN pid END AS playlist_id,
    CASE WHEN playlist_ref IS NULL THEN 'null_ref' WHEN ref = '' THEN 'empty_ref' WHEN pid IS NULL THEN 'bad_ref'
         WHEN row_number() OVER (PARTITION BY crawl_id, pid ORDER BY submitted_at, submission_id) > 1 THEN 'duplicate'
         ELSE 'ok' END AS verdict
  FROM p
)
SELECT c.crawl_id,
  count(DISTINCT x.playlist_id) AS submitted,
  count(DISTINCT x.playlist_id) FILTER (WHERE EXISTS (SELECT 1 FROM l WHERE l.endpoint = 'playlists'
      AND l.crawl_id = x.crawl_id AND l.resource_id = x.playlist_id)) AS requested,
  count(DISTINCT x.playlist_id) FILTER (WHERE EXISTS (SELECT 1 FROM l WHERE l.endpoint = 'playlists'
      AND l.crawl_id = x.crawl_id AND l.resource_id = x.playlist_id AND l.outcome = 'ok')) AS answered,
  count(DISTINCT x.playlist_id) FILTER (WHERE x.playlist_id IN (SELECT playlist_id FROM okp)) AS usable
FROM (SELECT DISTINCT crawl_id FROM playlist_submissions) c
LEFT JOIN (SELECT * FROM v WHERE verdict IN ('ok', 'duplicate')) x USING (crawl_id)
GROUP BY c.crawl_id
