SELECT msg_partition, msg_offset, ts AS timestamp, msg_key AS key, msg_value AS value
FROM count_messages
WHERE ts >= TIMESTAMPTZ '2021-02-15 00:00:00+00' AND ts < TIMESTAMPTZ '2021-02-16 00:00:00+00'
