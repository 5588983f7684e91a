WITH r AS (
  SELECT DISTINCT request_id, requested_at, actor_id, split_part(substr(path, 6), '/', 2) AS x FROM requests
  WHERE method = 'DELETE' AND split_part(substr(path, 6), '/', 1) = 'playlist' AND len(string_split(substr(path, 6), '/')) = 2
),
j AS (
  SELECT r.*, CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS BIGINT) END AS playlist_id FROM r
),
v AS (
  SELECT j.*, coalesce(p.consumers_users_id = j.actor_id AND u.consumer IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM bans b WHERE b.users_id = j.actor_id AND (b.end_time IS NULL OR b.end_time > j.requested_at))
     AND (NOT p.private OR EXISTS (SELECT 1 FROM subscriptions s WHERE s.consumers_users_id = j.actor_id
                                   AND s.end_time + INTERVAL 1 MINUTE > j.requested_at)), false) AS valid
  FROM j LEFT JOIN playlists p ON p.id = j.playlist_id LEFT JOIN users u ON u.id = j.actor_id
)
SELECT request_id, playlist_id,
  valid AND row_number() OVER (PARTITION BY playlist_id, valid ORDER BY requested_at, request_id) = 1 AS accepted
FROM v
