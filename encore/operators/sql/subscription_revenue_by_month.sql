SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, count(*) AS subscriptions,
       CAST(sum(price) AS DECIMAL(22,2)) AS revenue, count(DISTINCT consumers_users_id) AS consumers
FROM subscriptions GROUP BY ALL
