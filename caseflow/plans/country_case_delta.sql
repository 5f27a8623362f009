WITH c AS (SELECT *, TRY_CAST(regexp_extract(trim(Confirmed), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT) AS n FROM case_snapshots WHERE source_file = '02-15-2021.csv'),
     p AS (SELECT *, TRY_CAST(regexp_extract(trim(Confirmed), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT) AS n FROM case_snapshots WHERE source_file = '02-14-2021.csv')
SELECT c.Country_Region AS country, sum(c.n)::BIGINT AS cases, sum(c.n - p.n)::BIGINT AS new_cases
FROM c JOIN p ON c.Combined_Key = p.Combined_Key
GROUP BY c.Country_Region
