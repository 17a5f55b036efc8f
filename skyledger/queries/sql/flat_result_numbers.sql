WITH records(dataset, city, period, numbers, on_date) AS (
    SELECT 'city_avg_temp', city, year::VARCHAR, MAP {'avg_temp': avg_temp}, NULL::DATE
    FROM {{city_avg_temp}}
    UNION ALL
    SELECT 'city_temp_extremes', city, 'all', MAP {'max_temp': max_temp}, max_temp_date
    FROM {{city_temp_extremes}}
    UNION ALL
    SELECT 'city_temp_extremes', city, 'all', MAP {'min_temp': min_temp}, min_temp_date
    FROM {{city_temp_extremes}}
    UNION ALL
    SELECT 'monthly_precipitation', city, printf('%d-%02d', year, month),
           MAP {'precipitation': precipitation}, NULL
    FROM {{monthly_precipitation}}
    UNION ALL
    SELECT 'seasonal_comparison', city, year || '-' || season,
           MAP {'avg_temp': avg_temp, 'total_precipitation': total_precipitation}, NULL
    FROM {{seasonal_comparison}}
    UNION ALL
    SELECT 'extreme_weather', city, 'all',
           MAP {'avg_extreme_heat_days': avg_extreme_heat_days,
                'avg_extreme_cold_days': avg_extreme_cold_days,
                'avg_heavy_rain_days': avg_heavy_rain_days}, NULL
    FROM {{extreme_weather}}
    UNION ALL
    SELECT 'city_humidity', city, year::VARCHAR, MAP {'avg_humidity': avg_humidity}, NULL
    FROM {{city_humidity}}
    UNION ALL
    SELECT 'wind_stats', city, 'all',
           MAP {'avg_wind_speed': avg_wind_speed, 'max_wind_speed': max_wind_speed,
                'min_wind_speed': min_wind_speed}, NULL
    FROM {{wind_stats}}
)
SELECT dataset, city, period, unnest(map_keys(numbers)) AS measure,
       unnest(map_values(numbers)) AS amount, on_date
FROM records
