SELECT published_at::DATE AS publish_date, topic_partition, count(*) AS messages,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       count(*) - count(msg_value) AS null_values,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM topic_messages
GROUP BY ALL
