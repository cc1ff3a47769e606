SELECT * EXCLUDE (published_at) FROM {{decoded_messages}}
