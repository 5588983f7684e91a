SELECT s.id AS song_id,
       (SELECT list(c.id ORDER BY c.id) FROM comments c WHERE c.songs_id = s.id AND c.comments_id IS NULL) AS comment_ids
FROM songs s
