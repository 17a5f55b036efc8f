SELECT DISTINCT city
FROM {{clean_rows}}
ORDER BY city
