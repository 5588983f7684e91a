SELECT songs_id AS song_id, CAST(year(post_time) AS INTEGER) AS year, CAST(month(post_time) AS INTEGER) AS month,
       count(*) AS comments, sum(CASE WHEN comments_id IS NULL THEN 1 ELSE 0 END) AS top_level,
       count(DISTINCT consumers_users_id) AS authors
FROM comments GROUP BY ALL
