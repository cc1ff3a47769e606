WITH waits AS (
    SELECT published_at + INTERVAL 10 MINUTES AS overdue_at,
           coalesce(
               (SELECT min(committed_at)
                FROM consumer_commits AS saved
                WHERE saved.topic_partition = message.topic_partition
                  AND saved.topic_offset >= message.topic_offset
                  AND committed_at <= TIMESTAMP '2025-04-01 06:00:00'),
               TIMESTAMP '9999-01-01'
           ) AS read_at
    FROM topic_messages AS message
),
overdue AS (
    SELECT overdue_at, max(read_at) AS read_at
    FROM waits
    WHERE overdue_at < least(read_at, TIMESTAMP '2025-04-01 06:00:00')
    GROUP BY overdue_at
),
marked AS (
    SELECT *, overdue_at > max(read_at) OVER (
               ORDER BY overdue_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS opens
    FROM overdue
)
SELECT 'behind' AS alarm, min(overdue_at) AS raised_at,
       nullif(max(read_at), TIMESTAMP '9999-01-01') AS cleared_at, cleared_at IS NULL AS is_active
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY overdue_at) AS alarm_no FROM marked)
GROUP BY alarm_no
