SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       gap_end > gap_start + INTERVAL 25 HOURS AS exceeds_lookback
FROM (
    SELECT lag(created_at) OVER (ORDER BY created_at) AS gap_start, created_at AS gap_end
    FROM raw_transactions
)
WHERE gap_end > gap_start + INTERVAL 30 MINUTES
