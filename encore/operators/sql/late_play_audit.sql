WITH d AS (SELECT DISTINCT * FROM streams)
SELECT CAST(received_at AS DATE) AS day, count(*) AS plays,
       sum(CASE WHEN epoch_us(received_at) - epoch_us(stream_time) > 3600000000 THEN 1 ELSE 0 END) AS late_plays,
       max(epoch_us(received_at) - epoch_us(stream_time)) // 1000000 AS max_delay_seconds
FROM d GROUP BY ALL
