WITH hours AS (
    SELECT date_trunc('hour', published_at) AS publish_hour, count(*) AS messages,
           list_sort(list(epoch_us(published_at) - epoch_us(created_at))) AS lags,
           count(*) FILTER (published_at > created_at + INTERVAL 2 HOURS) AS late_messages
    FROM {{accepted_events}}
    WHERE created_at IS NOT NULL
    GROUP BY publish_hour
)
SELECT publish_hour, messages, late_messages,
       lags[ceil(50 * messages / 100)::BIGINT] AS p50_lag_us,
       lags[ceil(99 * messages / 100)::BIGINT] AS p99_lag_us,
       lags[-1] AS max_lag_us
FROM hours
