-- Per stored report day: rows, worldwide rows, repeated rows, and worldwide minus country sums.
WITH per_day AS (
    SELECT day, count(*) AS rows,
           count(*) FILTER (WHERE code = 'glo') AS global_rows,
           sum(cases) FILTER (WHERE code = 'glo') AS g_cases,
           sum(cases) FILTER (WHERE code <> 'glo') AS c_cases,
           sum(new_cases) FILTER (WHERE code = 'glo') AS g_new,
           sum(new_cases) FILTER (WHERE code <> 'glo') AS c_new,
           sum(population) FILTER (WHERE code = 'glo') AS g_pop,
           sum(population) FILTER (WHERE code <> 'glo') AS c_pop
    FROM report_history GROUP BY day
),
distinct_rows AS (
    SELECT day, count(*) AS n FROM (SELECT DISTINCT * FROM report_history) GROUP BY day
)
SELECT p.day, p.rows::BIGINT AS rows, p.global_rows::BIGINT AS global_rows,
       (p.rows - d.n)::BIGINT AS repeated_rows,
       (p.g_cases - p.c_cases)::BIGINT AS cases_gap,
       (p.g_new - p.c_new)::BIGINT AS new_cases_gap,
       (p.g_pop - p.c_pop)::BIGINT AS population_gap
FROM per_day p JOIN distinct_rows d USING (day)
