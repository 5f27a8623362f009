-- The published count log summed per minute and key.
WITH msgs AS (
    SELECT msg_partition, msg_offset, any_value(ts) AS ts, any_value(msg_key) AS msg_key,
           any_value(payload) AS payload
    FROM post_messages
    GROUP BY msg_partition, msg_offset
),
checked AS (
    -- j is the payload when it is well-formed JSON, else NULL, so the JSON
    -- functions below never see malformed text.
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM msgs
),
classified AS (
    SELECT msg_partition, msg_offset, ts, msg_key, payload,
        CASE
            WHEN payload IS NULL THEN 'null'
            WHEN regexp_matches(payload, '^\s*$') THEN 'empty'
            WHEN j IS NULL THEN 'malformed'
            WHEN json_type(j::JSON) <> 'OBJECT' THEN 'malformed'
            WHEN coalesce(json_type(j, '$.text'), 'NULL')
                 NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL') THEN 'schema'
            WHEN coalesce(json_type(j, '$.place'), 'NULL') NOT IN ('OBJECT', 'NULL') THEN 'schema'
        END AS reason,
        json_extract_string(j, '$.text') AS text,
        json_extract_string(j, '$.place.country_code') AS country_code
    FROM checked
),
posts AS (
    SELECT msg_partition, msg_offset, ts, msg_key, text, country_code,
           strftime(ts AT TIME ZONE 'UTC', '%m-%d-%Y') AS day,
           CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day_date
    FROM classified
    WHERE reason IS NULL
),
log AS (
    SELECT date_trunc('minute', ts) AS timestamp, lower(country_code) AS key, count(*) AS n
    FROM posts WHERE country_code IS NOT NULL GROUP BY date_trunc('minute', ts), country_code
    UNION ALL
    SELECT date_trunc('minute', ts), 'global', count(*) FROM posts GROUP BY 1
)
SELECT timestamp, key, sum(n)::BIGINT AS value FROM log GROUP BY 1, 2 HAVING sum(n) > 0
