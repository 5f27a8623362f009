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
runs AS (
    SELECT unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z0-9_]+([ \t\r\n]+[a-z0-9_]+)+')) AS run
    FROM posts
    WHERE text IS NOT NULL
),
split_runs AS (
    SELECT regexp_split_to_array(run, '[ \t\r\n]+') AS words FROM runs
),
pairs AS (
    SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word FROM split_runs
),
counts AS (
    SELECT first_word, second_word, count(*) AS n FROM pairs GROUP BY ALL
),
sums AS (
    SELECT *, sum(n) OVER (PARTITION BY first_word) AS as_first, sum(n) OVER (PARTITION BY second_word) AS as_second,
           sum(n) OVER () AS all_pairs
    FROM counts
)
SELECT first_word, second_word, n AS count, (n * all_pairs)::DOUBLE / (as_first * as_second)::DOUBLE AS lift
FROM sums
WHERE n >= 10 AND n * all_pairs >= 10 * as_first * as_second
