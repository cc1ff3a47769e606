WITH priced AS (
    SELECT p.created_at::DATE AS day, p.currency, p.amount, r.rate_date,
           if(p.currency = 'USD', 1, r.usd_rate)::DECIMAL(12, 6) AS usd_rate
    FROM {{clean_payments}} p
    LEFT JOIN fx_rates r
        ON r.currency = p.currency AND r.currency <> 'USD' AND r.usd_rate IS NOT NULL
        AND r.rate_date <= p.created_at::DATE
    QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY r.rate_date DESC) = 1
)
SELECT day, currency, count(*) AS tx_count, sum(amount)::DECIMAL(22, 2) AS total_amount,
       rate_date, usd_rate,
       sum(round(amount::DECIMAL(24, 2) * usd_rate, 2))::DECIMAL(22, 2) AS usd_amount
FROM priced
GROUP BY ALL
