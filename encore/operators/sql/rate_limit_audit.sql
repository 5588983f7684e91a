WITH r AS (SELECT DISTINCT * FROM requests),
p AS (
  SELECT remote_addr AS client, requested_at,
         method || ' /' ||
         CASE WHEN split_part(substr(path, 6), '/', 1) IN ('user', 'consumer', 'artist', 'song', 'album', 'playlist', 'card',
              'subscription', 'publisher', 'ban', 'comment', 'unban', 'report', 'top10', 'song_info', 'artist_info',
              'playlist_info', 'comment_info', 'subscription_info')
              THEN split_part(substr(path, 6), '/', 1) ELSE '<>' END ||
         repeat('/<>', len(string_split(substr(path, 6), '/')) - 1) AS route
  FROM r WHERE remote_addr IS NOT NULL
),
quotas(kind, window_size, quota) AS (
  VALUES ('signup', 'second', 2), ('signup', 'minute', 5), ('signup', 'hour', 10), ('signup', 'day', 15),
         ('login', 'second', 2), ('login', 'minute', 10), ('login', 'hour', 20), ('login', 'day', 30),
         ('default', 'second', 3), ('default', 'hour', 500)
),
w AS (
  SELECT p.client, p.route, q.window_size, date_trunc(q.window_size, p.requested_at) AS window_start, q.quota
  FROM p JOIN quotas q
    ON q.kind = CASE WHEN p.route = 'POST /consumer' THEN 'signup' WHEN p.route = 'PUT /user' THEN 'login' ELSE 'default' END
)
SELECT client, route, window_size, window_start, count(*) AS requests, quota, count(*) - quota AS excess
FROM w GROUP BY client, route, window_size, window_start, quota
HAVING count(*) > quota
