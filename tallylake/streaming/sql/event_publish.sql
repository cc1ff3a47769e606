SELECT transaction_id AS msg_key,
       * REPLACE (amount::DOUBLE AS amount, created_at::TEXT AS created_at)
FROM {{publishable_payments}}
