SELECT strftime(ts AT TIME ZONE 'UTC', '%m-%d-%Y') AS day, upper(msg_key) AS code,
       sum(CAST(msg_value AS BIGINT))::BIGINT AS tweets
FROM count_messages GROUP BY 1, 2
