-- Pairs of co-credited artists (DuckDB reference).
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
credits AS (
  SELECT resource_id, endpoint, j, CASE WHEN json_type(arts[j + 1], '$.id') = 'VARCHAR' THEN json_extract_string(arts[j + 1], '$.id') END AS artist_id, CASE WHEN json_type(arts[j + 1], '$.name') = 'VARCHAR' THEN json_extract_string(arts[j + 1], '$.name') END AS name
  FROM (SELECT resource_id, endpoint, json_extract(body, '$.artists[*]') AS arts FROM cur
        WHERE endpoint IN ('albums', 'tracks') AND json_type(body, '$.artists') = 'ARRAY') x,
       generate_series(0, len(arts) - 1) AS g(j)
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(DISTINCT a.resource_id) AS tracks
FROM (SELECT DISTINCT resource_id, artist_id FROM credits WHERE endpoint = 'tracks' AND artist_id IS NOT NULL) a
JOIN (SELECT DISTINCT resource_id, artist_id FROM credits WHERE endpoint = 'tracks' AND artist_id IS NOT NULL) b
  ON a.resource_id = b.resource_id AND a.artist_id < b.artist_id
GROUP BY 1, 2
