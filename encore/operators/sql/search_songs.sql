WITH k AS (
  SELECT DISTINCT split_part(substr(path, 6), '/', 2) AS keyword FROM requests
  WHERE method = 'GET' AND split_part(substr(path, 6), '/', 1) = 'song' AND len(string_split(substr(path, 6), '/')) = 2
)
SELECT k.keyword, s.id AS song_id, s.title, a.artist.stage_name AS artist_name
FROM k JOIN songs s ON lower(s.title) LIKE '%' || lower(replace(k.keyword, '+', ' ')) || '%' ESCAPE '\'
LEFT JOIN users a ON a.id = s.artists_users_id AND a.artist IS NOT NULL
