SELECT DISTINCT amount AS threshold, count(*) OVER from_top AS alerts,
       count(*) FILTER (is_fraud) OVER from_top AS true_alerts,
       true_alerts / alerts AS alert_precision,
       true_alerts / nullif(count(*) FILTER (is_fraud) OVER (), 0) AS alert_recall
FROM {{clean_payments}}
WINDOW from_top AS (ORDER BY amount DESC)
