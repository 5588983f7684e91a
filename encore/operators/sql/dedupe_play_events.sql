SELECT id, stream_time, songs_id, consumers_users_id, received_at, count(*) AS copies FROM streams GROUP BY ALL
