SELECT category, tx_count, (s * 0.01)::DECIMAL(22, 2) AS total_amount,
       (sign(s) * ((2 * abs(s) + n) // nullif(2 * n, 0)) * 0.01)::DECIMAL(12, 2) AS avg_amount
FROM (
    SELECT category, count(*) AS tx_count, count(amount) AS n, sum(amount * 100)::HUGEINT AS s
    FROM raw_transactions
    GROUP BY ALL
)
