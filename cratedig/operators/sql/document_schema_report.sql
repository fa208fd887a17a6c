-- Fields and types in all usable documents (DuckDB reference).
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
okv AS (SELECT * FROM l WHERE outcome = 'ok'),
nodes AS (
  SELECT endpoint, response_id, requested_at, t.type,
    regexp_replace(regexp_replace(t.fullkey, '\[[0-9]+\]', '[]', 'g'), '^\$\.?', '') AS path
  FROM okv, json_tree(body) AS t WHERE t.fullkey <> '$'
),
typed AS (
  SELECT DISTINCT endpoint, replace(path, '"', '') AS path, response_id, requested_at,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
      ELSE lower(type) END AS json_type
  FROM nodes
)
SELECT endpoint, path, json_type, count(*) AS responses, min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM typed GROUP BY endpoint, path, json_type
