-- Per crawl run: responses, outcome counts, attempts and time range (DuckDB reference).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id),
l AS (
  SELECT *, CASE
    WHEN status IS NULL THEN 'io_error'
    WHEN status = 429 THEN 'rate_limited'
    WHEN status < 200 OR status > 299 THEN 'http_error'
    WHEN body IS NULL OR trim(body, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
    WHEN NOT json_valid(body) THEN 'malformed'
    WHEN json_type(body) = 'OBJECT' THEN CASE WHEN len(json_keys(body)) = 0 THEN 'empty' ELSE 'ok' END
    WHEN json_type(body) = 'ARRAY' THEN CASE WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'malformed' END
    ELSE 'empty' END AS outcome
  FROM r
)
SELECT c.crawl_id, c.state,
  count(l.response_id) AS responses,
  count(*) FILTER (WHERE l.outcome = 'ok') AS ok,
  count(*) FILTER (WHERE l.outcome = 'io_error') AS io_error,
  count(*) FILTER (WHERE l.outcome = 'rate_limited') AS rate_limited,
  count(*) FILTER (WHERE l.outcome = 'http_error') AS http_error,
  count(*) FILTER (WHERE l.outcome = 'empty') AS empty,
  count(*) FILTER (WHERE l.outcome = 'malformed') AS malformed,
  avg(l.attempts) AS mean_attempts,
  min(l.requested_at) AS first_requested_at,
  max(l.requested_at) AS last_requested_at
FROM crawl_runs c LEFT JOIN l USING (crawl_id)
GROUP BY c.crawl_id, c.state
