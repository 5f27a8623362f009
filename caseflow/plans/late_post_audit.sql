WITH msgs AS (
    SELECT msg_partition, msg_offset, any_value(ts) AS ts FROM post_messages GROUP BY 1, 2
),
lags AS (
    SELECT ts,
           greatest(coalesce(epoch_us(max(ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(ts), 0), 0) AS lag
    FROM msgs
)
SELECT strftime(ts AT TIME ZONE 'UTC', '%m-%d-%Y') AS day, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE lag > 600000000)::BIGINT AS late,
       (max(lag) // 1000000)::BIGINT AS max_lag_seconds
FROM lags GROUP BY 1
