SELECT city, year, (row_number() OVER (PARTITION BY city ORDER BY year))::INT AS seq,
       count(*) FILTER (temp_max > 35) AS extreme_heat_days,
       count(*) FILTER (temp_min < -10) AS extreme_cold_days,
       count(*) FILTER (precipitation > 50) AS heavy_rain_days
FROM {{clean_rows}}
GROUP BY city, year
