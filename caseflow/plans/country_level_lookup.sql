SELECT * FROM country_lookup WHERE Province_State IS NULL
