-- Tracks per 30-second bucket (DuckDB reference).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM catalog_responses ORDER BY response_id),
l AS (SELECT *, CASE
    WHEN status IS NULL THEN 'io_error'
    WHEN status = 429 THEN 'rate_limited'
    WHEN status < 200 OR status > 299 THEN 'http_error'
    WHEN body IS NULL OR trim(body, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
    WHEN NOT json_valid(body) THEN 'malformed'
    WHEN json_type(body) = 'OBJECT' THEN CASE WHEN len(json_keys(body)) = 0 THEN 'empty' ELSE 'ok' END
    WHEN json_type(body) = 'ARRAY' THEN CASE WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'malformed' END
    ELSE 'empty' END AS outcome FROM r),
cur AS (
  SELECT * FROM l WHERE outcome = 'ok' AND resource_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY endpoint, resource_id ORDER BY requested_at DESC, response_id DESC) = 1
),
tdocs AS (
  SELECT resource_id, body, CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS track_id, CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS track_name,
    CASE WHEN json_type(body, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.duration_ms') AS BIGINT) END AS duration_ms, CASE WHEN json_type(body, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.popularity') AS BIGINT) END AS popularity,
    CASE WHEN json_type(body, '$.track_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.track_number') AS BIGINT) END AS track_number, CASE WHEN json_type(body, '$.album.id') = 'VARCHAR' THEN json_extract_string(body, '$.album.id') END AS album_id
  FROM cur WHERE endpoint = 'tracks'
)
SELECT CAST(30 * floor(duration_ms / 30000) AS BIGINT) AS bucket_start_s, count(*) AS tracks
FROM tdocs WHERE duration_ms >= 0 GROUP BY 1
