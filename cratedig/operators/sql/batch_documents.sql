-- Current document per resource: latest ok response, ties to the greater id (DuckDB reference).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id),
ok AS (
  SELECT * FROM r
  WHERE resource_id IS NOT NULL AND status BETWEEN 200 AND 299 AND body IS NOT NULL
    AND json_valid(body) AND json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint, resource_id
                               ORDER BY requested_at DESC, response_id DESC) AS rn,
         count(*) OVER (PARTITION BY endpoint, resource_id) AS versions
  FROM ok
)
SELECT endpoint, resource_id, response_id, crawl_id, requested_at, body, versions
FROM ranked WHERE rn = 1
