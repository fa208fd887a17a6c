-- The ten most popular tracks of every artist (DuckDB reference).
WITH credits AS (
  SELECT DISTINCT resource_id, json_extract_string(a, '$.id') AS artist_id
  FROM (SELECT resource_id, unnest(json_extract(body, '$.artists[*]')) AS a FROM {batch_documents}
        WHERE endpoint = 'tracks' AND json_type(body, '$.artists') = 'ARRAY')
  WHERE json_type(a, '$.id') = 'VARCHAR'
),
best AS (
  SELECT artist_id, track_id, track_name, popularity
  FROM credits JOIN {track_documents} USING (resource_id)
  WHERE track_id IS NOT NULL AND popularity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY artist_id, track_id ORDER BY popularity DESC, resource_id) = 1
)
SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY popularity DESC, track_id) AS rank, track_id, track_name, popularity
FROM best
QUALIFY rank <= 10
