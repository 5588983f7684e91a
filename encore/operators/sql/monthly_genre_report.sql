SELECT p.consumers_users_id AS consumer_id, CAST(year(p.stream_time) AS INTEGER) AS year,
       CAST(month(p.stream_time) AS INTEGER) AS month,
       CAST(year(p.stream_time) AS VARCHAR) || '-' || CAST(month(p.stream_time) AS VARCHAR) AS year_month,
       g.genre, count(*) AS playbacks
FROM plays p JOIN songs g ON g.id = p.songs_id
WHERE p.stream_time >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY ALL
