SELECT ['saved', 'stored'] AS stages, *
FROM (
    SELECT 'city_avg_temp', city, avg_temp FROM {{city_avg_temp}}
    UNION ALL SELECT 'city_temp_extremes', city, max_temp FROM {{city_temp_extremes}}
    UNION ALL SELECT 'monthly_precipitation', city, precipitation FROM {{monthly_precipitation}}
    UNION ALL SELECT 'seasonal_comparison', city, avg_temp FROM {{seasonal_comparison}}
    UNION ALL SELECT 'extreme_weather', city, avg_extreme_heat_days FROM {{extreme_weather}}
    UNION ALL SELECT 'city_humidity', city, avg_humidity FROM {{city_humidity}}
    UNION ALL SELECT 'wind_stats', city, avg_wind_speed FROM {{wind_stats}}
)
UNION ALL
SELECT ['saved'], *
FROM (
    SELECT 'temp_trend', city, total_change FROM {{temp_trend}} WHERE seq = 1
    UNION ALL
    SELECT 'precipitation_trend', city, total_change FROM {{precipitation_trend}} WHERE seq = 1
    UNION ALL
    SELECT 'annual_extreme_trend', city, sum(extreme_heat_days)
    FROM {{annual_extreme_trend}} GROUP BY city
)
