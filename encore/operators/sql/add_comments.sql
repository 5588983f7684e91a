WITH r AS (
  SELECT DISTINCT request_id, requested_at, actor_id, body, split_part(substr(path, 6), '/', 2) AS x FROM requests
  WHERE method = 'POST' AND split_part(substr(path, 6), '/', 1) = 'comment' AND len(string_split(substr(path, 6), '/')) = 2
),
j AS (
  SELECT r.*, CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS BIGINT) END AS song_id,
    coalesce(u.consumer IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM bans b WHERE b.users_id = r.actor_id AND (b.end_time IS NULL OR b.end_time > r.requested_at))
     AND EXISTS (SELECT 1 FROM songs s WHERE s.id = (CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS BIGINT) END))
     AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.content') = 'VARCHAR'
              AND length(json_extract_string(body, '$.content')) BETWEEN 1 AND 512 ELSE false END, false) AS ok
  FROM r LEFT JOIN users u ON u.id = r.actor_id
)
SELECT request_id, song_id, ok AS accepted,
  CASE WHEN ok THEN (SELECT max(id) FROM comments) + row_number() OVER (PARTITION BY ok ORDER BY requested_at, request_id) END AS comment_id
FROM j
