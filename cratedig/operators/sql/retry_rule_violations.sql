-- Responses breaking the retry rule (DuckDB reference).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id),
a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts ORDER BY attempt_id)
SELECT response_id, crawl_id, violation FROM (
  SELECT r.response_id, r.crawl_id, CASE
      WHEN h.rows IS NULL THEN 'no_attempts'
      WHEN r.attempts > c.max_attempts THEN 'too_many'
      WHEN r.attempts <> h.rows THEN 'count_mismatch'
      WHEN h.min_no <> 1 OR h.max_no <> h.rows OR h.nos <> h.rows THEN 'gap'
      WHEN h.early_bad > 0 THEN 'retried_non_429'
      WHEN h.last_status IS DISTINCT FROM r.status THEN 'status_mismatch'
    END AS violation
  FROM r
  LEFT JOIN (
    SELECT response_id, count(*) AS rows, count(DISTINCT attempt_no) AS nos, min(attempt_no) AS min_no,
      max(attempt_no) AS max_no, arg_max(status, attempt_no) AS last_status,
      count(*) FILTER (WHERE attempt_no < mx AND (status IS NULL OR status <> 429)) AS early_bad
    FROM (SELECT *, max(attempt_no) OVER (PARTITION BY response_id) AS mx FROM a) GROUP BY response_id
  ) h USING (response_id)
  LEFT JOIN crawl_runs c ON c.crawl_id = r.crawl_id
) WHERE violation IS NOT NULL
