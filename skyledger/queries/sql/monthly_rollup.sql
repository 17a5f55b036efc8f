SELECT city, year, month, count(*) AS row_count,
       {{total(temp_avg)}} AS temp_sum, {{total(humidity)}} AS humidity_sum,
       {{total(precipitation)}} AS precipitation_sum, {{total(wind_speed)}} AS wind_sum,
       min(wind_speed) AS wind_min, max(wind_speed) AS wind_max,
       max(temp_max) AS max_temp, first(date ORDER BY temp_max DESC, date DESC) AS max_temp_date,
       min(temp_min) AS min_temp, first(date ORDER BY temp_min, date DESC) AS min_temp_date,
       count(*) FILTER (temp_max > 35) AS heat_days,
       count(*) FILTER (temp_min < -10) AS cold_days,
       count(*) FILTER (precipitation > 50) AS rain_days
FROM {{clean_rows}}
GROUP BY city, year, month
