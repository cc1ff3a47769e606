SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
               THEN msg_value::JSON END AS payload
FROM topic_messages
