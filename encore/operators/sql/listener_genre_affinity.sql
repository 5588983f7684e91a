, g AS (
  SELECT p.consumers_users_id AS consumer_id, lower(trim(s.genre)) AS genre, count(*) AS plays
  FROM plays p JOIN songs s ON s.id = p.songs_id GROUP BY ALL
)
SELECT consumer_id, genre, plays, CAST(plays AS DOUBLE) / total AS share FROM (
  SELECT *, sum(plays) OVER (PARTITION BY consumer_id) AS total,
         row_number() OVER (PARTITION BY consumer_id ORDER BY plays DESC, genre) AS rn FROM g
) WHERE rn = 1
