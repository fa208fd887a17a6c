-- Resources that answer 404 since their last ok response (DuckDB reference).
WITH r AS (
  SELECT DISTINCT response_id, o.endpoint, o.resource_id, o.status, outcome, requested_at
  FROM {response_outcomes} AS o JOIN catalog_responses AS c USING (response_id)
  WHERE o.resource_id IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY endpoint, resource_id ORDER BY requested_at, response_id) AS n FROM r),
last_ok AS (SELECT endpoint, resource_id, max(n) AS n, max(requested_at) AS at FROM ranked WHERE outcome = 'ok' GROUP BY ALL)
SELECT endpoint, resource_id, any_value(last_ok.at) AS last_ok_at, min(requested_at) AS withdrawn_at
FROM ranked JOIN last_ok USING (endpoint, resource_id)
WHERE status = 404 AND ranked.n > last_ok.n
GROUP BY endpoint, resource_id
