SELECT DISTINCT year
FROM {{clean_rows}}
ORDER BY year
