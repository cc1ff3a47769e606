WITH versions AS (
    SELECT *, DATE '0001-01-01' AS run_date FROM raw_transactions
    UNION
    SELECT * FROM transaction_deltas
),
steps AS (
    SELECT *, lower(trim(status, ' ')) AS to_status,
           lag(lower(trim(status, ' '))) OVER (PARTITION BY transaction_id ORDER BY run_date)
               AS from_status
    FROM versions
)
SELECT run_date, from_status, to_status, count(*) AS tx_count,
       sum(amount)::DECIMAL(22, 2) AS total_amount,
       max(run_date - created_at::DATE)::INT AS max_age_days
FROM steps
WHERE from_status <> to_status
GROUP BY ALL
