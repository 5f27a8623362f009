WITH snaps AS (
    SELECT *, try_strptime(regexp_extract(source_file, '^(.*)\.csv$', 1), '%m-%d-%Y')::DATE AS file_date,
           TRY_CAST(regexp_extract(trim(Confirmed), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT) AS n
    FROM case_snapshots
),
files AS (SELECT DISTINCT source_file, file_date FROM snaps),
row_stats AS (
    SELECT source_file, count(*)::BIGINT AS rows,
           count(*) FILTER (WHERE Combined_Key IS NULL)::BIGINT AS null_keys,
           count(*) FILTER (WHERE n IS NULL)::BIGINT AS bad_confirmed
    FROM snaps GROUP BY source_file
),
distinct_rows AS (
    SELECT source_file, count(*)::BIGINT AS n_distinct
    FROM (SELECT DISTINCT source_file, FIPS, Admin2, Province_State, Country_Region, Last_Update, Lat, Long_,
                 Confirmed, Deaths, Recovered, Active, Combined_Key, Incident_Rate, Case_Fatality_Ratio
          FROM case_snapshots)
    GROUP BY source_file
),
key_counts AS (
    SELECT source_file, file_date, Combined_Key, count(*) AS n
    FROM snaps WHERE Combined_Key IS NOT NULL GROUP BY ALL
),
repeated AS (
    SELECT source_file, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys FROM key_counts GROUP BY 1
),
compare AS (
    SELECT f.source_file,
           (SELECT count(*) FROM key_counts p WHERE p.file_date = f.file_date - INTERVAL 1 DAY
              AND p.Combined_Key NOT IN (SELECT Combined_Key FROM key_counts h WHERE h.source_file = f.source_file))::BIGINT AS missing_regions,
           (SELECT count(*) FROM key_counts h WHERE h.source_file = f.source_file
              AND h.Combined_Key NOT IN (SELECT Combined_Key FROM key_counts p WHERE p.file_date = f.file_date - INTERVAL 1 DAY))::BIGINT AS new_regions,
           (SELECT count(*) FROM snaps c JOIN snaps p ON c.Combined_Key = p.Combined_Key
              AND p.file_date = c.file_date - INTERVAL 1 DAY
            WHERE c.file_date = f.file_date AND c.n - p.n < 0)::BIGINT AS negative_deltas,
           EXISTS (SELECT 1 FROM snaps p WHERE p.file_date = f.file_date - INTERVAL 1 DAY) AS has_previous
    FROM files f
)
SELECT f.source_file, s.rows, (s.rows - d.n_distinct)::BIGINT AS repeated_rows, s.null_keys,
       coalesce(r.repeated_keys, 0)::BIGINT AS repeated_keys, s.bad_confirmed,
       CASE WHEN c.has_previous THEN c.missing_regions END AS missing_regions,
       CASE WHEN c.has_previous THEN c.new_regions END AS new_regions,
       CASE WHEN c.has_previous THEN c.negative_deltas END AS negative_deltas
FROM files f
JOIN row_stats s USING (source_file)
JOIN distinct_rows d USING (source_file)
LEFT JOIN repeated r USING (source_file)
JOIN compare c USING (source_file)
