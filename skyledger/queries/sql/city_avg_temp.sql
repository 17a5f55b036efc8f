SELECT city, year, {{mean(temp_avg)}} AS avg_temp
FROM {{clean_rows}}
GROUP BY city, year
