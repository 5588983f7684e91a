SELECT s.consumers_users_id AS consumer_id, max(s.end_time) AS last_end,
       CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max(s.end_time))) / 86400000000) AS INTEGER) AS lapsed_days,
       count(*) AS periods
FROM subscriptions s
WHERE s.consumers_users_id IN (SELECT id FROM users WHERE consumer IS NOT NULL)
GROUP BY s.consumers_users_id
HAVING max(s.end_time) + INTERVAL 1 MINUTE <= TIMESTAMP '2026-01-01 00:00:00'
