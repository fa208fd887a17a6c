-- Attempts, waits and status that retrying only after a 429 gives (DuckDB reference).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id),
a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts ORDER BY attempt_id),
log AS (
  SELECT r.response_id, a.status, coalesce(c.max_attempts, 3) AS most,
    CASE WHEN regexp_full_match(retry_after, '\s*[0-9]+\s*')
         THEN CAST(trim(regexp_replace(retry_after, '\s', '', 'g')) AS BIGINT) ELSE coalesce(c.default_retry_after_s, 3) END AS wait_s,
    row_number() OVER w AS n,
    coalesce(sum(CASE WHEN a.status IS DISTINCT FROM 429 THEN 1 ELSE 0 END)
      OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ended_before
  FROM r JOIN a USING (response_id) LEFT JOIN crawl_runs AS c USING (crawl_id)
  WINDOW w AS (PARTITION BY r.response_id ORDER BY attempt_no, attempt_id)
),
taken AS (SELECT * FROM log WHERE ended_before = 0 AND n <= most),
rule AS (
  SELECT response_id, max(n) AS attempts, arg_max(coalesce(status, -1), n) AS status, sum(wait_s) - arg_max(wait_s, n) AS wait_s
  FROM taken GROUP BY response_id
)
SELECT r.response_id, coalesce(rule.attempts, 0)::INTEGER AS rule_attempts, nullif(rule.status, -1) AS rule_status,
  coalesce(rule.wait_s, 0)::BIGINT AS rule_wait_s,
  CASE WHEN rule.attempts IS NULL OR (rule.status = 429 AND rule.attempts < coalesce(c.max_attempts, 3)) THEN 'log_ended'
       WHEN rule.attempts = r.attempts AND nullif(rule.status, -1) IS NOT DISTINCT FROM r.status THEN 'same'
       ELSE 'different' END AS verdict
FROM r LEFT JOIN rule USING (response_id) LEFT JOIN crawl_runs AS c USING (crawl_id)
