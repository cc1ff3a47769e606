-- Silver, with the delivered payments in the place of the source table.
WITH raw_transactions AS (
    SELECT * EXCLUDE (username, country) FROM {{stream_dedup}} WHERE created_at IS NOT NULL
)
SELECT * FROM {{silver_transactions}}
