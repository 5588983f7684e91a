WITH pub AS (
  SELECT DISTINCT s.artists_users_id AS artist_id, p.id, p.name, o.consumer.display_name AS author
  FROM playlists p, unnest(p.song_ids) AS e(song_id)
  JOIN songs s ON s.id = e.song_id
  LEFT JOIN users o ON o.id = p.consumers_users_id AND o.consumer IS NOT NULL
  WHERE NOT p.private
),
pairs AS (
  SELECT artist_id, list(DISTINCT {'playlist_name': name, 'author_name': author} ORDER BY {'playlist_name': name, 'author_name': author}) AS l
  FROM pub GROUP BY artist_id
)
SELECT u.id AS artist_id, u.artist.stage_name AS stage_name,
  (SELECT list(DISTINCT s.title ORDER BY s.title) FROM songs s WHERE s.artists_users_id = u.id) AS released_songs,
  (SELECT list(DISTINCT s.title ORDER BY s.title) FROM songs s WHERE list_contains(s.collaborator_ids, u.id)) AS featured_songs,
  (SELECT list(DISTINCT a.title ORDER BY a.title) FROM albums a WHERE a.artists_users_id = u.id) AS albums,
  pairs.l AS public_playlists
FROM users u LEFT JOIN pairs ON pairs.artist_id = u.id
WHERE u.artist IS NOT NULL
