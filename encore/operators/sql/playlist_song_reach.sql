WITH e AS (SELECT DISTINCT p.id, p.private, p.consumers_users_id, unnest(p.song_ids) AS song_id FROM playlists p)
SELECT song_id, count(*) AS playlists, sum(CASE WHEN NOT private THEN 1 ELSE 0 END) AS public_playlists,
       count(DISTINCT consumers_users_id) AS owners
FROM e GROUP BY song_id
