SELECT consumers_users_id AS consumer_id, id AS subscription_id, start_time, end_time
FROM subscriptions WHERE end_time > TIMESTAMP '2026-01-01 00:00:00'
