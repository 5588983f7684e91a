WITH r AS (
  SELECT DISTINCT request_id, requested_at, actor_id, TRY_CAST(split_part(substr(path, 6), '/', 2) AS BIGINT) AS playlist_id
  FROM requests
  WHERE method = 'GET' AND split_part(substr(path, 6), '/', 1) = 'playlist_info' AND len(string_split(substr(path, 6), '/')) = 2
    AND regexp_full_match(split_part(substr(path, 6), '/', 2), '[0-9]+')
),
v AS (
  SELECT r.*, u.consumer IS NOT NULL AS is_consumer, coalesce(u.administrator, false) AS is_admin,
    EXISTS (SELECT 1 FROM bans b WHERE b.users_id = r.actor_id AND (b.end_time IS NULL OR b.end_time > r.requested_at)) AS banned,
    EXISTS (SELECT 1 FROM subscriptions s WHERE s.consumers_users_id = r.actor_id AND s.end_time + INTERVAL 1 MINUTE > r.requested_at) AS premium
  FROM r LEFT JOIN users u ON u.id = r.actor_id
)
SELECT v.request_id, v.actor_id AS viewer_id, p.id AS playlist_id, p.name AS playlist_name,
  o.consumer.display_name AS creator_name, p.private,
  coalesce((SELECT list(s.title ORDER BY e.pos) FROM unnest(p.song_ids) WITH ORDINALITY AS e(song_id, pos)
            JOIN songs s ON s.id = e.song_id), []) AS song_names
FROM v JOIN playlists p ON p.id = v.playlist_id
LEFT JOIN users o ON o.id = p.consumers_users_id AND o.consumer IS NOT NULL
WHERE NOT v.banned AND (v.is_consumer OR v.is_admin)
  AND (NOT p.private OR (p.consumers_users_id = v.actor_id AND v.is_consumer AND v.premium))
