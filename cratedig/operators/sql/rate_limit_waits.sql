-- 429 answers and requested waits per UTC hour of sending (DuckDB reference).
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts ORDER BY attempt_id),
w AS (
  SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour,
    CASE WHEN regexp_full_match(retry_after, '\s*[0-9]+\s*')
         THEN CAST(trim(regexp_replace(retry_after, '\s', '', 'g')) AS BIGINT) ELSE 3 END AS wait_s
  FROM a WHERE status = 429
)
SELECT hour, count(*) AS rate_limited, avg(wait_s) AS mean_wait_s, sum(wait_s)::BIGINT AS total_wait_s
FROM w GROUP BY hour
