WITH k AS (
  SELECT DISTINCT split_part(substr(path, 6), '/', 2) AS keyword FROM requests
  WHERE method = 'GET' AND split_part(substr(path, 6), '/', 1) = 'artist' AND len(string_split(substr(path, 6), '/')) = 2
)
SELECT k.keyword, u.id AS artist_id, u.artist.stage_name AS stage_name
FROM k JOIN users u ON u.artist IS NOT NULL
 AND lower(u.artist.stage_name) LIKE '%' || lower(replace(k.keyword, '+', ' ')) || '%' ESCAPE '\'
