, m AS (
  SELECT CAST(year(stream_time) AS INTEGER) AS year, CAST(month(stream_time) AS INTEGER) AS month, songs_id AS song_id, count(*) AS plays
  FROM plays GROUP BY ALL
)
SELECT year, month, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, song_id) AS rank FROM m
) WHERE rank <= 10
