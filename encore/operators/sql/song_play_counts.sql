SELECT s.id AS song_id, count(p.id) AS plays, count(DISTINCT p.consumers_users_id) AS listeners,
       min(p.stream_time) AS first_play, max(p.stream_time) AS last_play
FROM songs s LEFT JOIN plays p ON p.songs_id = s.id
GROUP BY s.id
