-- Tracks of all pages of each album's listing (DuckDB reference).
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
albums AS (
  SELECT * FROM l WHERE outcome = 'ok' AND endpoint = 'albums' AND resource_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY requested_at DESC, response_id DESC) = 1
),
best AS (
  SELECT resource_id, followed_url AS url, CASE WHEN json_type(body, '$.next') = 'VARCHAR' THEN json_extract_string(body, '$.next') END AS next,
    CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]') ELSE [] END AS items
  FROM pl WHERE outcome = 'ok' AND endpoint = 'albums' AND followed_url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY resource_id, followed_url ORDER BY requested_at DESC, page_id DESC) = 1
),
walk AS (
  SELECT resource_id, 0 AS page, CASE WHEN json_type(body, '$.tracks.next') = 'VARCHAR' THEN json_extract_string(body, '$.tracks.next') END AS next, []::VARCHAR[] AS seen,
    CASE WHEN json_type(body, '$.tracks.items') = 'ARRAY' THEN json_extract(body, '$.tracks.items[*]') ELSE [] END AS items
  FROM albums
  UNION ALL
  SELECT w.resource_id, w.page + 1, b.next, list_append(w.seen, b.url), b.items
  FROM walk AS w JOIN best AS b ON b.resource_id = w.resource_id AND b.url = w.next AND w.next <> ''
  WHERE NOT list_contains(w.seen, b.url)
),
ends AS (SELECT resource_id, coalesce(arg_max(coalesce(next, ''), page) = '', true) AS complete FROM walk GROUP BY resource_id),
items AS (SELECT resource_id, page, i, items[i + 1] AS item FROM walk, generate_series(0, len(items) - 1) AS g(i))
SELECT resource_id, (row_number() OVER (PARTITION BY resource_id ORDER BY page, i) - 1)::INTEGER AS position,
  CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS album_id, CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS album_name, CASE WHEN json_type(body, '$.release_date') = 'VARCHAR' THEN json_extract_string(body, '$.release_date') END AS release_date, CASE WHEN json_type(body, '$.type') = 'VARCHAR' THEN json_extract_string(body, '$.type') END AS type,
  CASE WHEN json_type(body, '$.artists[0].name') = 'VARCHAR' THEN json_extract_string(body, '$.artists[0].name') END AS artist_name, CASE WHEN json_type(item, '$.id') = 'VARCHAR' THEN json_extract_string(item, '$.id') END AS track_id,
  CASE WHEN json_type(body, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.popularity') AS BIGINT) END AS popularity,
  complete
FROM items JOIN albums USING (resource_id) JOIN ends USING (resource_id)
