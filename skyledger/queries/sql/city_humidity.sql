SELECT city, year, {{mean(humidity)}} AS avg_humidity
FROM {{clean_rows}}
GROUP BY city, year
