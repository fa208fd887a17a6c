-- Response ids landed more than once, and whether the copies agree (DuckDB reference).
SELECT response_id, count(*) AS copies,
  count(DISTINCT (crawl_id, endpoint, resource_id, requested_at, landed_at, attempts, status, error, body)) = 1
    AS identical
FROM catalog_responses GROUP BY response_id HAVING count(*) > 1
