-- Track features of every playlist over complete listings (DuckDB reference).
WITH snapshots AS (SELECT * FROM {playlist_pages_merged}),
starts AS (
  SELECT resource_id AS playlist_id, crawl_id, max(requested_at) AS started FROM (
    SELECT c.resource_id, c.crawl_id, requested_at FROM catalog_responses AS c JOIN {response_outcomes} AS o USING (response_id)
    WHERE o.endpoint = 'playlists' AND outcome = 'ok'
    UNION ALL
    SELECT resource_id, crawl_id, requested_at FROM listing_pages
    WHERE endpoint = 'playlists' AND followed_url IS NULL AND status BETWEEN 200 AND 299 AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0)
  GROUP BY ALL
),
chosen AS (
  SELECT DISTINCT playlist_id, crawl_id, complete, started FROM snapshots JOIN starts USING (playlist_id, crawl_id)
  QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY complete DESC, started DESC, crawl_id DESC) = 1
),
listed AS (
  SELECT DISTINCT playlist_id, album_id, album_name, release_date, artist_name, a.track_id
  FROM (SELECT DISTINCT playlist_id, album_id FROM snapshots JOIN chosen USING (playlist_id, crawl_id))
  JOIN {album_listing_pages} AS a USING (album_id)
  WHERE a.track_id IS NOT NULL
)
SELECT playlist_id, l.album_id, l.album_name, l.release_date, l.artist_name, track_id, track_name, duration_ms / 1000 AS duration_seconds, popularity, track_number
FROM listed AS l LEFT JOIN {track_documents} AS t USING (track_id)
