-- Playlist references normalised to ids, with verdicts (DuckDB reference).
WITH s AS (
  SELECT *, trim(playlist_ref, ' ' || chr(9)) AS ref FROM playlist_submissions
),
p AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(ref, '[0-9A-Za-z]{22}') THEN ref
      WHEN regexp_full_match(ref, 'catalog:playlist:[0-9A-Za-z]{22}') THEN substr(ref, 18)
      WHEN regexp_full_match(ref, 'https://open\.musiccat\.example/playlist/[0-9A-Za-z]{22}(\?.*)?', 's')
        THEN substr(ref, 40, 22)
    END AS pid
  FROM s
),
v AS (
  SELECT *, CASE WHEN pid IS NOT NULL THEN row_number() OVER (
              PARTITION BY crawl_id, pid ORDER BY submitted_at, submission_id) END AS nth
  FROM p
)
SELECT submission_id, crawl_id,
  CASE WHEN playlist_ref IS NOT NULL AND ref <> '' AND pid IS NOT NULL THEN pid END AS playlist_id,
  CASE
    WHEN playlist_ref IS NULL THEN 'null_ref'
    WHEN ref = '' THEN 'empty_ref'
    WHEN pid IS NULL THEN 'bad_ref'
    WHEN nth > 1 THEN 'duplicate'
    ELSE 'ok'
  END AS verdict
FROM v
