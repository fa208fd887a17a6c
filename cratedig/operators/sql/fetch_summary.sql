-- Requested and successful responses and resources per endpoint (DuckDB reference).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id),
l AS (
  SELECT *, CASE WHEN status BETWEEN 200 AND 299 AND body IS NOT NULL AND json_valid(body)
                 THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0
                 ELSE false END AS is_ok
  FROM r
)
SELECT endpoint,
  count(*) AS responses,
  count(*) FILTER (WHERE is_ok) AS ok_responses,
  count(DISTINCT resource_id) AS resources,
  count(DISTINCT resource_id) FILTER (WHERE is_ok) AS ok_resources,
  avg(attempts) AS mean_attempts
FROM l GROUP BY endpoint
