SELECT s.id AS song_id, s.title, a.artist.stage_name AS artist_name,
  (SELECT list(DISTINCT x.artist.stage_name ORDER BY x.artist.stage_name) FROM users x
     WHERE x.artist IS NOT NULL AND list_contains(s.collaborator_ids, x.id)) AS collaborators,
  (SELECT arg_min(al.title, al.id) FROM albums al WHERE list_contains(al.song_ids, s.id)) AS album_name,
  s.genre,
  CAST(s.duration // 60 AS VARCHAR) || ':' || CAST(s.duration % 60 AS VARCHAR) AS duration,
  s.explicit, strftime(s.release_date, '%Y-%m-%d') AS release_date
FROM songs s LEFT JOIN users a ON a.id = s.artists_users_id AND a.artist IS NOT NULL
