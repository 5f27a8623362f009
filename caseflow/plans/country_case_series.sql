WITH snaps AS (
    SELECT *, try_strptime(regexp_extract(source_file, '^(.*)\.csv$', 1), '%m-%d-%Y')::DATE AS file_date,
           TRY_CAST(regexp_extract(trim(Confirmed), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT) AS n
    FROM case_snapshots
)
SELECT strftime(c.file_date, '%m-%d-%Y') AS day, c.Country_Region AS country,
       sum(c.n)::BIGINT AS cases, sum(c.n - p.n)::BIGINT AS new_cases
FROM snaps c JOIN snaps p ON c.Combined_Key = p.Combined_Key AND p.file_date = c.file_date - INTERVAL 1 DAY
GROUP BY c.file_date, c.Country_Region
