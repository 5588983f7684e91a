, firsts AS (SELECT consumers_users_id, min(CAST(stream_time AS DATE)) AS day FROM plays GROUP BY ALL)
SELECT d.day, d.listeners, d.plays, coalesce(f.n, 0) AS new_listeners
FROM (SELECT CAST(stream_time AS DATE) AS day, count(DISTINCT consumers_users_id) AS listeners, count(*) AS plays FROM plays GROUP BY ALL) d
LEFT JOIN (SELECT day, count(*) AS n FROM firsts GROUP BY ALL) f USING (day)
