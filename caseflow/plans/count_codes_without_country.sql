WITH merged AS (SELECT strftime(ts AT TIME ZONE 'UTC', '%m-%d-%Y') AS day, upper(msg_key) AS code,
       sum(CAST(msg_value AS BIGINT))::BIGINT AS tweets
FROM count_messages GROUP BY 1, 2),
codes AS (SELECT DISTINCT upper(iso2) AS code FROM country_lookup WHERE Province_State IS NULL AND iso2 IS NOT NULL)
SELECT day, code, tweets FROM merged
WHERE code <> 'GLOBAL' AND code NOT IN (SELECT code FROM codes)
