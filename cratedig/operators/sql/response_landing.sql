-- The landing table: distinct responses with outcome and landing date (DuckDB reference).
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
)
SELECT response_id, crawl_id, endpoint, resource_id, requested_at, landed_at, attempts, status, error, body, outcome,
  CAST(landed_at AS DATE) AS landed_date FROM l
