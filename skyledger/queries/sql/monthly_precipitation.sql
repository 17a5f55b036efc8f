SELECT city, year, month, {{total(precipitation)}} AS precipitation
FROM {{clean_rows}}
GROUP BY city, year, month
