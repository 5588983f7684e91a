, per_song AS (SELECT songs_id, count(*) AS plays FROM plays GROUP BY ALL),
own AS (
  SELECT s.artists_users_id AS artist_id, count(*) AS songs, sum(coalesce(ps.plays, 0)) AS own_plays
  FROM songs s LEFT JOIN per_song ps ON ps.songs_id = s.id GROUP BY ALL
),
guest AS (
  SELECT g.artist_id, sum(ps.plays) AS guest_plays FROM (
    SELECT DISTINCT s.id, s.artists_users_id, unnest(s.collaborator_ids) AS artist_id FROM songs s
  ) g JOIN per_song ps ON ps.songs_id = g.id
  WHERE g.artist_id <> g.artists_users_id GROUP BY ALL
),
lis AS (
  SELECT s.artists_users_id AS artist_id, count(DISTINCT p.consumers_users_id) AS listeners
  FROM plays p JOIN songs s ON s.id = p.songs_id GROUP BY ALL
)
SELECT u.id AS artist_id, coalesce(o.songs, 0) AS songs, CAST(coalesce(o.own_plays, 0) AS BIGINT) AS own_plays,
       CAST(coalesce(g.guest_plays, 0) AS BIGINT) AS guest_plays, coalesce(l.listeners, 0) AS listeners
FROM users u LEFT JOIN own o ON o.artist_id = u.id LEFT JOIN guest g ON g.artist_id = u.id LEFT JOIN lis l ON l.artist_id = u.id
WHERE u.artist IS NOT NULL
