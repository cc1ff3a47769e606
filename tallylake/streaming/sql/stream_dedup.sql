SELECT * EXCLUDE (published_at, topic_partition, topic_offset) FROM {{first_deliveries}}
