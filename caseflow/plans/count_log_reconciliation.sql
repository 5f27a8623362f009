-- Count-topic totals beside the posts received, per UTC day and case-folded code.
WITH msgs AS (
    SELECT msg_partition, msg_offset, any_value(ts) AS ts, any_value(payload) AS payload
    FROM post_messages
    GROUP BY msg_partition, msg_offset
),
checked AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM msgs
),
classified AS (
    SELECT ts,
        CASE
            WHEN payload IS NULL THEN 'null'
            WHEN regexp_matches(payload, '^\s*$') THEN 'empty'
            WHEN j IS NULL THEN 'malformed'
            WHEN json_type(j::JSON) <> 'OBJECT' THEN 'malformed'
            WHEN coalesce(json_type(j, '$.text'), 'NULL')
                 NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL') THEN 'schema'
            WHEN coalesce(json_type(j, '$.place'), 'NULL') NOT IN ('OBJECT', 'NULL') THEN 'schema'
        END AS reason,
        json_extract_string(j, '$.place.country_code') AS country_code
    FROM checked
),
posts AS (
    SELECT strftime(ts AT TIME ZONE 'UTC', '%m-%d-%Y') AS day, country_code FROM classified WHERE reason IS NULL
),
counted AS (
    SELECT day, upper(country_code) AS code, count(*) AS n FROM posts WHERE country_code IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT day, 'GLOBAL', count(*) FROM posts GROUP BY 1
),
logged AS (
    SELECT strftime(ts AT TIME ZONE 'UTC', '%m-%d-%Y') AS day, upper(msg_key) AS code,
           sum(CAST(msg_value AS BIGINT)) AS n
    FROM count_messages GROUP BY 1, 2
)
SELECT coalesce(l.day, c.day) AS day, coalesce(l.code, c.code) AS code,
       coalesce(l.n, 0)::BIGINT AS logged, coalesce(c.n, 0)::BIGINT AS counted,
       (coalesce(l.n, 0) - coalesce(c.n, 0))::BIGINT AS difference
FROM logged l FULL OUTER JOIN counted c ON l.day = c.day AND l.code = c.code
