WITH RECURSIVE flagged AS (
    SELECT user_id, merchant, created_at::DATE AS day, amount
    FROM {{clean_payments}}
    WHERE is_fraud AND merchant IS NOT NULL
),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM flagged a JOIN flagged b USING (merchant, day)
    WHERE a.user_id <> b.user_id
),
reachable AS (
    SELECT user_id, user_id AS origin FROM links GROUP BY user_id HAVING user_id < min(other)
    UNION
    SELECT other, origin FROM reachable JOIN links USING (user_id) WHERE other > origin
),
members AS (SELECT user_id, min(origin) AS ring_id FROM reachable GROUP BY user_id),
amounts AS (SELECT user_id, sum(amount) AS amount FROM flagged GROUP BY user_id)
SELECT user_id, ring_id, count(*) OVER ring AS ring_size,
       amount::DECIMAL(22, 2) AS user_fraud_amount,
       (sum(amount) OVER ring)::DECIMAL(22, 2) AS ring_fraud_amount
FROM members JOIN amounts USING (user_id)
WINDOW ring AS (PARTITION BY ring_id)
