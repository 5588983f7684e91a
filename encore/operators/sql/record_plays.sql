WITH r AS (
  SELECT DISTINCT request_id, requested_at, actor_id, substr(path, 6) AS x FROM requests
  WHERE method = 'PUT' AND regexp_full_match(path, '/api/[^/]+') AND path <> '/api/user'
),
j AS (
  SELECT r.*, CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS BIGINT) END AS song_id,
    (u.consumer IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM bans b WHERE b.users_id = r.actor_id AND (b.end_time IS NULL OR b.end_time > r.requested_at))
     AND regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) >= 1
     AND EXISTS (SELECT 1 FROM songs s WHERE s.id = TRY_CAST(x AS BIGINT))) AS ok
  FROM r LEFT JOIN users u ON u.id = r.actor_id
)
SELECT request_id, actor_id AS consumer_id, song_id, coalesce(ok, false) AS accepted,
  CASE WHEN ok THEN requested_at END AS stream_time,
  CASE WHEN ok THEN (SELECT max(id) FROM streams) + row_number() OVER (PARTITION BY coalesce(ok, false) ORDER BY requested_at, request_id) END AS stream_id
FROM j
