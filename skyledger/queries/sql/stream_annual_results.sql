SELECT city, year, {{mean(temp_avg)}} AS avg_temp, {{mean(humidity)}} AS avg_humidity,
       {{total(precipitation)}} AS total_precipitation,
       max(temp_max) AS max_temp, first(date ORDER BY temp_max DESC, date DESC) AS max_temp_date,
       min(temp_min) AS min_temp, first(date ORDER BY temp_min, date DESC) AS min_temp_date,
       count(*) FILTER (temp_max > 35) AS extreme_heat_days,
       count(*) FILTER (temp_min < -10) AS extreme_cold_days,
       count(*) FILTER (precipitation > 50) AS heavy_rain_days
FROM {{clean_rows}}
GROUP BY city, year
