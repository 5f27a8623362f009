SELECT msg_partition, msg_offset, ts, msg_key, msg_value
FROM count_messages
WHERE NOT coalesce(regexp_full_match(msg_value, '[+-]?[0-9]+') AND TRY_CAST(msg_value AS BIGINT) IS NOT NULL, false)
