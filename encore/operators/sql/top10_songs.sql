, counts AS (
  SELECT consumers_users_id, songs_id, count(*) AS stream_count FROM plays GROUP BY ALL
), gate AS (
  SELECT consumers_users_id, max(stream_time) AS last_updated FROM plays GROUP BY ALL
  HAVING count(DISTINCT songs_id) >= 10
), ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.consumers_users_id ORDER BY c.stream_count DESC, c.songs_id) AS position
  FROM counts c
)
SELECT r.consumers_users_id AS consumer_id, CAST(r.position AS SMALLINT) AS position, r.songs_id, r.stream_count, g.last_updated
FROM ranked r JOIN gate g USING (consumers_users_id)
WHERE r.position <= 10
