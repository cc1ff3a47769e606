-- Users are updated in the even steps, merchants in the odd ones.
WITH RECURSIVE payments AS (SELECT * FROM {{clean_payments}} WHERE merchant IS NOT NULL),
bases AS (SELECT user_id, avg(is_fraud::INT) AS base FROM payments GROUP BY user_id),
arcs AS (
    SELECT 0 AS parity, user_id AS source, merchant AS target, NULL::DOUBLE AS base FROM payments
    UNION
    SELECT 1, merchant, user_id, base FROM payments JOIN bases USING (user_id)
),
risks AS (
    SELECT 0 AS step, user_id AS node, 0::BIGINT AS neighbours, base AS risk FROM bases
    UNION ALL
    SELECT step + 1, target, count(*), coalesce(0.15 * base + 0.85 * avg(risk), avg(risk))
    FROM risks JOIN arcs ON source = node AND parity = step % 2
    WHERE step < 20
    GROUP BY step, target, base
)
SELECT if(step = 20, 'user', 'merchant') AS node_type, node, neighbours, risk
FROM risks
WHERE step >= 19
