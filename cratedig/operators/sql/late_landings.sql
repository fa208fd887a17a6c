-- Responses landed more than an hour after the request, per crawl and endpoint (DuckDB reference).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id),
d AS (SELECT crawl_id, endpoint, epoch(landed_at) - epoch(requested_at) AS delay FROM r)
SELECT crawl_id, endpoint, count(*) AS late, max(delay) AS max_delay_s
FROM d WHERE delay > 3600 GROUP BY ALL
