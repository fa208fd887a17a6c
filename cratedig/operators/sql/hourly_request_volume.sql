-- Requests, attempts and rate-limited answers per endpoint and UTC hour (DuckDB reference).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id)
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour, endpoint,
  count(*) AS requests, sum(attempts)::BIGINT AS attempts_sum,
  count(*) FILTER (WHERE status = 429) AS rate_limited
FROM r GROUP BY ALL
