SELECT transaction_id, user_id, created_at, amount, n AS prior_count, s / n / 100 AS prior_mean,
       sqrt((n * q - s * s) / (n * (n - 1))) / 100 AS prior_stddev,
       (amount - prior_mean) / prior_stddev AS z_score
FROM (
    SELECT *, count(*) OVER past AS n, sum(cents) OVER past AS s, sum(cents * cents) OVER past AS q
    FROM (SELECT *, (amount * 100)::HUGEINT AS cents FROM {{clean_payments}})
    WINDOW past AS (
        PARTITION BY user_id ORDER BY created_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
WHERE n >= 10 AND n * q > s * s
  -- z > 2, in whole numbers.
  AND n * cents > s AND (n * cents - s) * (n * cents - s) * (n - 1) > 4 * n * (n * q - s * s)
