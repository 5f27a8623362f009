-- The 20 words most typical of each country's posts, by exact comparison of fractions.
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
located AS (
    SELECT msg_partition, msg_offset, upper(country_code) AS code, lower(replace(coalesce(text, ''), 'İ', 'i' || chr(775))) AS text
    FROM posts WHERE country_code <> ''
),
words AS (
    SELECT DISTINCT msg_partition, msg_offset, code, unnest(regexp_extract_all(text, '[a-z0-9_]+')) AS word FROM located
),
messages AS (SELECT code, count(*) AS m, sum(count(*)) OVER () AS everyone FROM located GROUP BY code),
counted AS (SELECT code, word, count(*) AS posts, sum(count(*)) OVER (PARTITION BY word) AS posts_everywhere FROM words GROUP BY 1, 2),
typical AS (
    SELECT code, word, posts, posts_everywhere::BIGINT AS posts_everywhere,
           posts::DOUBLE * everyone / (posts_everywhere * m) AS lift,
           posts::HUGEINT * 1000000000000000000 // posts_everywhere::HUGEINT AS share
    FROM counted JOIN messages USING (code)
    WHERE posts >= 5 AND posts::HUGEINT * everyone > posts_everywhere::HUGEINT * m
)
SELECT * FROM (
    SELECT code, row_number() OVER (PARTITION BY code ORDER BY share DESC, posts DESC, word)::INT AS rank,
           word, posts, posts_everywhere, lift FROM typical)
WHERE rank <= 20
