-- Attempts whose path does not match their response (DuckDB reference).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id),
a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts ORDER BY attempt_id)
SELECT a.attempt_id, a.response_id, a.request_path, e.expected_path FROM a
LEFT JOIN (SELECT response_id, CASE WHEN resource_id IS NULL THEN '/v1/' || endpoint || '/'
                  WHEN endpoint = 'playlists' THEN '/v1/playlists/' || resource_id || '/items'
                  ELSE '/v1/' || endpoint || '/' || resource_id END AS expected_path FROM r) e USING (response_id)
WHERE e.expected_path IS NULL OR a.request_path <> e.expected_path
