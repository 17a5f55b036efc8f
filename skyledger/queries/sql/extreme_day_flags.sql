SELECT city, date, temp_max, temp_min, precipitation,
       temp_max > 35 AS is_heat, temp_min < -10 AS is_cold, precipitation > 50 AS is_heavy_rain
FROM {{clean_rows}}
WHERE is_heat OR is_cold OR is_heavy_rain
