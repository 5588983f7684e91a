SELECT a.consumers_users_id AS consumer_id, a.id AS first_id, b.id AS second_id,
       (epoch_us(least(a.end_time, b.end_time)) - epoch_us(greatest(a.start_time, b.start_time))) // 1000000 AS overlap_seconds
FROM subscriptions a JOIN subscriptions b
  ON a.consumers_users_id = b.consumers_users_id AND a.id < b.id
 AND a.start_time < b.end_time AND b.start_time < a.end_time
