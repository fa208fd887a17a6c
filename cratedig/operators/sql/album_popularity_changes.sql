-- Changes of album popularity between fetches (DuckDB reference).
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
SELECT resource_id, from_response_id, to_response_id, to_requested_at, old_popularity, new_popularity FROM (
  SELECT resource_id, lag(response_id) OVER w AS from_response_id, response_id AS to_response_id,
    requested_at AS to_requested_at, lag(pop) OVER w AS old_popularity, pop AS new_popularity,
    row_number() OVER w AS n
  FROM (SELECT *, CASE WHEN json_type(body, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.popularity') AS BIGINT) END AS pop FROM okv WHERE endpoint = 'albums')
  WINDOW w AS (PARTITION BY resource_id ORDER BY requested_at, response_id)
) WHERE n > 1 AND old_popularity IS DISTINCT FROM new_popularity
