WITH dated AS (
    SELECT regexp_replace(Combined_Key, ' *, *', ', ', 'g') AS region,
           CAST(strptime(replace(source_file, '.csv', ''), '%m-%d-%Y') AS DATE) AS day_date,
           TRY_CAST(regexp_extract(trim(Confirmed), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT) AS n
    FROM case_snapshots
),
readings AS (
    SELECT region, day_date, max(n) AS n FROM dated WHERE region IS NOT NULL AND n IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT region, CAST(unnest(generate_series(min(day_date), (SELECT max(day_date) FROM dated), INTERVAL 1 DAY)) AS DATE) AS day_date
    FROM readings GROUP BY region
),
carried AS (
    SELECT c.region, c.day_date,
           last_value(r.n IGNORE NULLS) OVER (PARTITION BY c.region ORDER BY c.day_date) AS n
    FROM calendar AS c LEFT JOIN readings AS r USING (region, day_date)
),
lowered AS (
    SELECT region, day_date,
           min(n) OVER (PARTITION BY region ORDER BY day_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS cases
    FROM carried
)
SELECT region, strftime(day_date, '%m-%d-%Y') AS day, cases,
       cases - lag(cases) OVER (PARTITION BY region ORDER BY day_date) AS new_cases
FROM lowered
