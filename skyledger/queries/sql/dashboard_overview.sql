SELECT city, latest_year, city_count, avg_temp AS latest_avg_temp,
       max_temp, max_temp_date, min_temp, min_temp_date,
       avg_extreme_heat_days, avg_extreme_cold_days, avg_heavy_rain_days
FROM (
    SELECT coalesce(max(year), 2024) AS latest_year, count(DISTINCT city) AS city_count
    FROM {{clean_rows}}
)
LEFT JOIN (
    SELECT *
    FROM {{city_temp_extremes}}
    JOIN {{extreme_weather}} USING (city)
    LEFT JOIN {{latest_year_temps}} USING (city)
) ON true
