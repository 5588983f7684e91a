SELECT users_id AS user_id, count(*) AS bans,
       bool_or(end_time IS NULL OR end_time > TIMESTAMP '2026-01-01 00:00:00') AS active,
       bool_or(end_time IS NULL) AS permanent,
       sum(CASE WHEN manual_unban THEN 1 ELSE 0 END) AS manual_unbans,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM bans GROUP BY users_id
