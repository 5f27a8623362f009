-- Correlation of each word's daily share with worldwide new cases, with absent days filled in.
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
snaps AS (
    SELECT *, try_strptime(regexp_extract(source_file, '^(.*)\.csv$', 1), '%m-%d-%Y')::DATE AS file_date,
           TRY_CAST(regexp_extract(trim(Confirmed), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT) AS n
    FROM case_snapshots
),
words AS (
    SELECT day_date, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS word
    FROM posts WHERE day_date BETWEEN DATE '2021-02-01' AND DATE '2021-02-28'
),
counted AS (SELECT day_date, word, count(*) AS n FROM words GROUP BY 1, 2),
worldwide AS (
    SELECT c.file_date AS day_date, sum(c.n - p.n)::DOUBLE AS new_cases
    FROM snaps c JOIN snaps p ON c.Combined_Key = p.Combined_Key AND p.file_date = c.file_date - INTERVAL 1 DAY
    GROUP BY 1 HAVING count(c.n - p.n) > 0
),
days AS (
    SELECT day_date, new_cases, total FROM worldwide JOIN (SELECT day_date, sum(n) AS total FROM counted GROUP BY 1) USING (day_date)
),
usual AS (SELECT word FROM counted JOIN days USING (day_date) GROUP BY word HAVING count(*) >= 10),
filled AS (
    SELECT word, new_cases, coalesce(n, 0) AS n, coalesce(n, 0) / total AS share
    FROM usual CROSS JOIN days LEFT JOIN counted USING (word, day_date)
)
SELECT word, count(*) FILTER (n > 0)::INT AS days, sum(n)::BIGINT AS occurrences,
       CASE WHEN count(*) >= 3 AND min(share) < max(share) AND min(new_cases) < max(new_cases) THEN corr(share, new_cases) END AS correlation
FROM filled GROUP BY word
