WITH dated AS (
    SELECT dayofweek(created_at) + 1 AS day_of_week, hour(created_at) AS hour_of_day,
           created_at::DATE AS day, count(*) AS n, sum(amount) AS amount,
           count(*) FILTER (is_fraud) AS flagged
    FROM {{clean_payments}}
    GROUP BY ALL
),
cells AS (SELECT * FROM range(1, 8) AS days(day_of_week), range(24) AS hours(hour_of_day))
SELECT day_of_week::INT AS day_of_week, hour_of_day::INT AS hour_of_day,
       coalesce(sum(n), 0)::BIGINT AS tx_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
       coalesce(max(n), 0) AS peak_tx_count,
       first(day ORDER BY n DESC, day) AS peak_date,
       (round(10000 * sum(flagged) / sum(n)) / 100)::DECIMAL(5, 2) AS fraud_rate_pct
FROM cells
LEFT JOIN dated USING (day_of_week, hour_of_day)
GROUP BY ALL
