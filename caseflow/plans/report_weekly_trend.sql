WITH d AS (SELECT DISTINCT * FROM report_history),
per_day AS (
    SELECT code, strptime(day, '%m-%d-%Y')::DATE AS day_date, sum(new_cases) AS new_cases, sum(tweets) AS tweets
    FROM d GROUP BY 1, 2
)
SELECT code, strftime(day_date, '%m-%d-%Y') AS day,
       CAST(sum(new_cases) OVER w AS BIGINT) AS new_cases_7d,
       CAST(sum(tweets) OVER w AS BIGINT) AS tweets_7d,
       CAST(count(*) OVER w AS INTEGER) AS days_present
FROM per_day
WINDOW w AS (PARTITION BY code ORDER BY day_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
