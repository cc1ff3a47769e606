SELECT transaction_id, day, category, currency, amount, is_fraud, n AS peer_count,
       s / n / 100 AS peer_mean, sqrt((n * q - s * s) / (n * (n - 1))) / 100 AS peer_stddev,
       (amount - peer_mean) / peer_stddev AS z_score
FROM (
    SELECT *, count(*) OVER peers AS n, sum(cents) OVER peers AS s, sum(cents * cents) OVER peers AS q
    FROM (
        SELECT *, created_at::DATE AS day, (amount * 100)::HUGEINT AS cents FROM {{clean_payments}}
    )
    WINDOW peers AS (PARTITION BY day, category, currency)
)
-- z > 2, in whole numbers.
WHERE n * cents > s AND (n * cents - s) * (n * cents - s) * (n - 1) > 4 * n * (n * q - s * s)
