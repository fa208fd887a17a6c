-- Artist ids under several names (DuckDB reference).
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
credits AS (
  SELECT resource_id, endpoint, j, CASE WHEN json_type(arts[j + 1], '$.id') = 'VARCHAR' THEN json_extract_string(arts[j + 1], '$.id') END AS artist_id, CASE WHEN json_type(arts[j + 1], '$.name') = 'VARCHAR' THEN json_extract_string(arts[j + 1], '$.name') END AS name
  FROM (SELECT resource_id, endpoint, json_extract(body, '$.artists[*]') AS arts FROM cur
        WHERE endpoint IN ('albums', 'tracks') AND json_type(body, '$.artists') = 'ARRAY') x,
       generate_series(0, len(arts) - 1) AS g(j)
)
SELECT artist_id, count(DISTINCT name) AS names, min(name) AS first_name FROM (
  SELECT artist_id, name FROM credits
  UNION ALL
  SELECT CASE WHEN json_type(arts[j + 1], '$.id') = 'VARCHAR' THEN json_extract_string(arts[j + 1], '$.id') END, CASE WHEN json_type(arts[j + 1], '$.name') = 'VARCHAR' THEN json_extract_string(arts[j + 1], '$.name') END
  FROM (SELECT json_extract(e, '$.item.artists[*]') AS arts FROM pentries
        WHERE json_type(e, '$.item.artists') = 'ARRAY') x, generate_series(0, len(arts) - 1) AS g(j)
) WHERE artist_id IS NOT NULL AND name IS NOT NULL GROUP BY artist_id HAVING count(DISTINCT name) >= 2
