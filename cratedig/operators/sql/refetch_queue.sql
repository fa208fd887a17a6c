-- Resources whose latest response failed transiently (DuckDB reference).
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
last AS (
  SELECT * FROM l WHERE resource_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY endpoint, resource_id ORDER BY requested_at DESC, response_id DESC) = 1
),
stats AS (
  SELECT endpoint, resource_id, count(*) AS n, count(*) FILTER (WHERE outcome = 'ok') AS oks,
    count(*) FILTER (WHERE outcome <> 'ok') AS fails
  FROM l WHERE resource_id IS NOT NULL GROUP BY ALL
)
SELECT x.endpoint, x.resource_id, x.outcome AS last_outcome, x.status AS last_status, x.requested_at AS last_requested_at,
  s.fails AS failures, s.oks > 0 AS ever_ok
FROM last x JOIN stats s USING (endpoint, resource_id)
WHERE x.outcome IN ('rate_limited', 'io_error') OR (x.outcome = 'http_error' AND x.status >= 500)
