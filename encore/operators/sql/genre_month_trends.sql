, g AS (
  SELECT CAST(year(p.stream_time) AS INTEGER) AS year, CAST(month(p.stream_time) AS INTEGER) AS month,
         lower(trim(s.genre)) AS genre, count(*) AS plays, count(DISTINCT p.consumers_users_id) AS listeners
  FROM plays p JOIN songs s ON s.id = p.songs_id GROUP BY ALL
)
SELECT *, CAST(plays AS DOUBLE) / sum(plays) OVER (PARTITION BY year, month) AS share FROM g
