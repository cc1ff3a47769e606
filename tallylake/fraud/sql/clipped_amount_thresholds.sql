WITH RECURSIVE passes AS (
    SELECT category, currency, count(*) AS tx_count, 0 AS rounds, list(amount) AS kept
    FROM {{clean_payments}}
    GROUP BY category, currency
    UNION ALL
    SELECT category, currency, tx_count, rounds + 1, list_filter(kept, lambda x: x <= amount_limit)
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_samp(kept) AS amount_limit FROM passes)
    WHERE rounds < 20 AND list_max(kept) > list_min(kept) AND list_max(kept) > amount_limit
)
SELECT category, currency, tx_count, rounds, len(kept) AS kept_count, list_avg(kept) AS kept_mean,
       list_avg(kept) + 3 * list_stddev_samp(kept) AS amount_limit
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY category, currency)
