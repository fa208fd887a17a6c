-- Playlists a stopped crawl still has to request (DuckDB reference).
WITH s AS (SELECT *, trim(playlist_ref, ' ' || chr(9)) AS ref FROM playlist_submissions),
p AS (
  SELECT *, CASE
      WHEN regexp_full_match(ref, '[0-9A-Za-z]{22}') THEN ref
      WHEN regexp_full_match(ref, 'catalog:playlist:[0-9A-Za-z]{22}') THEN substr(ref, 18)
      WHEN regexp_full_match(ref, 'https://open\.musiccat\.example/playlist/[0-9A-Za-z]{22}(\?.*)?', 's')
        THEN substr(ref, 40, 22)
    END AS pid
  FROM s
),
v AS (
  SELECT submission_id, crawl_id, submitted_at, submitted_by,
    CASE WHEN playlist_ref IS NOT NULL AND ref <> '' THEN pid END AS playlist_id,
    CASE WHEN playlist_ref IS NULL THEN 'null_ref' WHEN ref = '' THEN 'empty_ref' WHEN pid IS NULL THEN 'bad_ref'
         WHEN row_number() OVER (PARTITION BY crawl_id, pid ORDER BY submitted_at, submission_id) > 1 THEN 'duplicate'
         ELSE 'ok' END AS verdict
  FROM p
)
SELECT x.crawl_id, x.playlist_id, min(x.submitted_at) AS submitted_at
FROM v x JOIN crawl_runs c USING (crawl_id)
WHERE c.state IN ('aborted', 'running') AND x.verdict IN ('ok', 'duplicate')
  AND NOT EXISTS (SELECT 1 FROM catalog_responses r WHERE r.endpoint = 'playlists'
                  AND r.crawl_id = x.crawl_id AND r.resource_id = x.playlist_id)
GROUP BY 1, 2
