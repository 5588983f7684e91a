WITH r AS (
  SELECT DISTINCT request_id, requested_at, actor_id, body FROM requests
  WHERE method = 'POST' AND path = '/api/subscription' AND json_valid(body)
    AND json_type(body) = 'OBJECT'
),
buy AS (
  SELECT r.*, json_extract_string(body, '$.period') AS period,
         CAST(json_extract(body, '$.cards') AS JSON[]) AS cards
  FROM r JOIN users u ON u.id = r.actor_id AND u.consumer IS NOT NULL
  WHERE json_type(body, '$.period') = 'VARCHAR' AND json_extract_string(body, '$.period') IN ('month', 'quarter', 'semester')
    AND json_type(body, '$.cards') = 'ARRAY'
    AND NOT EXISTS (SELECT 1 FROM bans b WHERE b.users_id = r.actor_id AND (b.end_time IS NULL OR b.end_time > r.requested_at))
),
ok AS (
  SELECT request_id, CASE period WHEN 'month' THEN 7 WHEN 'quarter' THEN 21 ELSE 42 END AS price,
         list_transform(cards, lambda x: json_extract_string(x, '$')) AS numbers
  FROM buy
  WHERE len(cards) BETWEEN 1 AND 10000
    AND list_bool_and(list_transform(cards, lambda x: json_type(x) = 'VARCHAR'))
),
valid AS (
  SELECT * FROM ok
  WHERE len(list_distinct(numbers)) = len(numbers)
    AND NOT EXISTS (SELECT 1 FROM unnest(numbers) AS n(num) WHERE num NOT IN (SELECT number FROM prepaid_cards))
),
cards AS (
  SELECT v.request_id, v.price, c.id AS card_id, c.credit
  FROM valid v, unnest(v.numbers) AS n(num) JOIN prepaid_cards c ON c.number = n.num
)
SELECT request_id, card_id,
  CAST(least(credit, greatest(price - coalesce(sum(credit) OVER (PARTITION BY request_id ORDER BY card_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0)) AS DECIMAL(12,2)) AS amount_used,
  CAST(greatest(price - sum(credit) OVER (PARTITION BY request_id), 0) AS DECIMAL(12,2)) AS shortfall
FROM cards
