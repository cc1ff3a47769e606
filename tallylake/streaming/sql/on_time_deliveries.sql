SELECT * FROM {{first_deliveries}} WHERE published_at <= created_at + INTERVAL 2 HOURS
