SELECT is_fraud, count,
       (sign(s) * ((2 * abs(s) + n) // nullif(2 * n, 0)) * 0.01)::DECIMAL(12, 2) AS avg_amount,
       max_amount
FROM (
    SELECT is_fraud, count(*) AS count, count(amount) AS n, sum(amount * 100)::HUGEINT AS s,
           max(amount) AS max_amount
    FROM raw_transactions
    GROUP BY ALL
)
