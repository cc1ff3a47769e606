SELECT grain, date_trunc(grain, created_at)::DATE AS period_start, category, count(*) AS tx_count,
       count(DISTINCT user_id) AS unique_users
FROM {{clean_payments}}, (VALUES ('day'), ('week'), ('month')) AS grains(grain)
GROUP BY ALL
