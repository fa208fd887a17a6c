-- Each playlist's pages put together per crawl (DuckDB reference).
WITH RECURSIVE r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id),
l AS (SELECT *, CASE
    WHEN status IS NULL THEN 'io_error'
    WHEN status = 429 THEN 'rate_limited'
    WHEN status < 200 OR status > 299 THEN 'http_error'
    WHEN body IS NULL OR trim(body, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
    WHEN NOT json_valid(body) THEN 'malformed'
    WHEN json_type(body) = 'OBJECT' THEN CASE WHEN len(json_keys(body)) = 0 THEN 'empty' ELSE 'ok' END
    WHEN json_type(body) = 'ARRAY' THEN CASE WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'malformed' END
    ELSE 'empty' END AS outcome FROM r),
pl AS (SELECT *, CASE
    WHEN status IS NULL THEN 'io_error'
    WHEN status = 429 THEN 'rate_limited'
    WHEN status < 200 OR status > 299 THEN 'http_error'
    WHEN body IS NULL OR trim(body, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
    WHEN NOT json_valid(body) THEN 'malformed'
    WHEN json_type(body) = 'OBJECT' THEN CASE WHEN len(json_keys(body)) = 0 THEN 'empty' ELSE 'ok' END
    WHEN json_type(body) = 'ARRAY' THEN CASE WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'malformed' END
    ELSE 'empty' END AS outcome FROM listing_pages),
starts AS (
  SELECT resource_id, crawl_id, requested_at, response_id AS id, body FROM l WHERE outcome = 'ok' AND endpoint = 'playlists' AND resource_id IS NOT NULL
  UNION ALL
  SELECT resource_id, crawl_id, requested_at, page_id, body FROM pl WHERE outcome = 'ok' AND endpoint = 'playlists' AND followed_url IS NULL
),
best AS (
  SELECT resource_id, crawl_id, followed_url AS url, body FROM pl
  WHERE outcome = 'ok' AND endpoint = 'playlists' AND followed_url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY resource_id, crawl_id, followed_url ORDER BY requested_at DESC, page_id DESC) = 1
),
first AS (
  SELECT * FROM starts QUALIFY row_number() OVER (PARTITION BY resource_id, crawl_id ORDER BY requested_at DESC, id DESC) = 1
),
walk AS (
  SELECT resource_id, crawl_id, 0 AS page, body, CASE WHEN json_type(body, '$.next') = 'VARCHAR' THEN json_extract_string(body, '$.next') END AS next, []::VARCHAR[] AS seen FROM first
  UNION ALL
  SELECT w.resource_id, w.crawl_id, w.page + 1, b.body, CASE WHEN json_type(b.body, '$.next') = 'VARCHAR' THEN json_extract_string(b.body, '$.next') END, list_append(w.seen, b.url)
  FROM walk AS w JOIN best AS b ON b.resource_id = w.resource_id AND b.crawl_id = w.crawl_id AND b.url = w.next AND w.next <> ''
  WHERE NOT list_contains(w.seen, b.url)
),
ends AS (SELECT resource_id, crawl_id, coalesce(arg_max(coalesce(next, ''), page) = '', true) AS complete FROM walk GROUP BY resource_id, crawl_id),
lists AS (
  SELECT resource_id, crawl_id, page, json_extract(body, '$.items[*]') AS items FROM walk WHERE json_type(body, '$.items') = 'ARRAY'
),
entries AS (
  SELECT resource_id, crawl_id, items[i + 1] AS e, row_number() OVER (PARTITION BY resource_id, crawl_id ORDER BY page, i) - 1 AS position
  FROM lists, generate_series(0, len(items) - 1) AS g(i)
)
SELECT resource_id AS playlist_id, crawl_id, position::INTEGER AS position, CASE WHEN json_type(e, '$.item.id') = 'VARCHAR' THEN json_extract_string(e, '$.item.id') END AS track_id,
  CASE WHEN json_type(e, '$.item.album.id') = 'VARCHAR' THEN json_extract_string(e, '$.item.album.id') END AS album_id, complete
FROM entries JOIN ends USING (resource_id, crawl_id) WHERE json_type(e, '$.item') = 'OBJECT'
