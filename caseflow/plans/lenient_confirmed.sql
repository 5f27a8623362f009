SELECT source_file, Combined_Key, Confirmed, TRY_CAST(regexp_extract(trim(Confirmed), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT) AS confirmed_value
FROM case_snapshots
