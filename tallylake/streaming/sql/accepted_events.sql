SELECT * EXCLUDE (reject_reason) FROM {{decoded_messages}} WHERE reject_reason IS NULL
