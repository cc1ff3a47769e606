WITH steps(step_no, step, figure, passed) AS (
    SELECT 1, 'freshness_check', recent_count, passed FROM {{freshness_check}}
    UNION ALL
    SELECT 2, 'bronze_snapshot', sum(row_count), true FROM {{bronze_snapshot}}
    UNION ALL
    SELECT 3, 'silver_transactions', count(*), true FROM {{silver_transactions}}
    UNION ALL
    SELECT 4, 'gold_build', sum(row_count), true
    FROM {{gold_build}} WHERE model <> 'stg_transactions'
    UNION ALL
    SELECT 5, 'dq_report', count(*) FILTER (NOT passed), bool_and(passed) FROM {{dq_report}}
    UNION ALL
    SELECT 6, 'dq_gate', count(*) FILTER (NOT passed), bool_and(passed) FROM {{dq_gate}}
),
first_failure AS (
    SELECT coalesce(min(step_no), 7) AS failed_step FROM steps WHERE NOT passed
)
SELECT step_no, step,
       CASE sign(step_no - failed_step) WHEN -1 THEN 'success' WHEN 0 THEN 'failed' ELSE 'skipped' END
           AS status,
       CASE WHEN step_no <= failed_step THEN figure::BIGINT END AS figure
FROM steps, first_failure
