SELECT date_trunc('minute', ts) AS timestamp, lower(msg_key) AS key,
       CAST(sum(CAST(msg_value AS BIGINT)) AS VARCHAR) AS value
FROM count_messages
GROUP BY ALL
