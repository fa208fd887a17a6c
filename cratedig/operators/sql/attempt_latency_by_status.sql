-- Answer times per endpoint and status (DuckDB reference).
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts ORDER BY attempt_id)
SELECT CASE WHEN starts_with(request_path, '/v1/') THEN regexp_extract(request_path, '^/v1/([^/]*)', 1) END AS endpoint,
  status, count(*) AS attempts, avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM a GROUP BY 1, 2
