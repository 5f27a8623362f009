WITH cur AS (SELECT * FROM case_snapshots WHERE source_file = '02-15-2021.csv'),
prev AS (SELECT * FROM case_snapshots WHERE source_file = '02-14-2021.csv'),
countries AS (
    SELECT c.Country_Region AS country, count(*)::BIGINT AS rows,
           bool_or(c.Combined_Key IN (SELECT Combined_Key FROM prev WHERE Combined_Key IS NOT NULL)) AS paired
    FROM cur c GROUP BY c.Country_Region
),
lookup AS (
    SELECT Country_Region AS country, count(iso2) AS coded
    FROM country_lookup WHERE Province_State IS NULL GROUP BY 1
),
status AS (
    SELECT c.country, c.rows,
           CASE WHEN NOT coalesce(c.paired, false) THEN 'no_pairs'
                WHEN l.country IS NULL THEN 'no_lookup'
                WHEN l.coded = 0 THEN 'no_code' END AS status
    FROM countries c LEFT JOIN lookup l ON l.country = c.country
)
SELECT country, status, rows FROM status WHERE status IS NOT NULL
