-- Unchanged spans of each document (DuckDB reference).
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
okv AS (SELECT * FROM l WHERE outcome = 'ok'),
flagged AS (
  SELECT *, CASE WHEN lag(body) OVER w IS DISTINCT FROM body THEN 1 ELSE 0 END AS starts
  FROM okv WHERE resource_id IS NOT NULL
  WINDOW w AS (PARTITION BY endpoint, resource_id ORDER BY requested_at, response_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY endpoint, resource_id ORDER BY requested_at, response_id) AS version FROM flagged
),
spans AS (
  SELECT endpoint, resource_id, version, count(*) AS responses, any_value(body) AS body,
    arg_min(response_id, (requested_at, response_id)) AS response_id, min(requested_at) AS valid_from
  FROM numbered GROUP BY endpoint, resource_id, version
)
SELECT endpoint, resource_id, version::BIGINT AS version, response_id, valid_from,
  lead(valid_from) OVER (PARTITION BY endpoint, resource_id ORDER BY version) AS valid_to, responses, body
FROM spans
