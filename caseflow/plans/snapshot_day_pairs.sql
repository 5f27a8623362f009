SELECT c.Combined_Key, c.Country_Region AS country, c.Confirmed AS confirmed_cur, p.Confirmed AS confirmed_prev
FROM case_snapshots c JOIN case_snapshots p ON c.Combined_Key = p.Combined_Key
WHERE c.source_file = '02-15-2021.csv' AND p.source_file = '02-14-2021.csv'
