WITH temps AS {{temp_trend}},
rain AS {{precipitation_trend}},
records(dataset, city, period, numbers) AS (
    SELECT 'temp_trend', city, year::VARCHAR, MAP {'avg_temp': avg_temp, 'temp_change': temp_change}
    FROM temps
    UNION ALL
    SELECT 'temp_trend', city, 'all',
           MAP {'total_change': total_change, 'start_temp': start_temp, 'end_temp': end_temp}
    FROM temps WHERE seq = 1
    UNION ALL
    SELECT 'precipitation_trend', city, year::VARCHAR,
           MAP {'total_precipitation': total_precipitation, 'precip_change': precip_change}
    FROM rain
    UNION ALL
    SELECT 'precipitation_trend', city, 'all',
           MAP {'total_change': total_change, 'start_precip': start_precip,
                'end_precip': end_precip}
    FROM rain WHERE seq = 1
    UNION ALL
    SELECT 'annual_extreme_trend', city, year::VARCHAR,
           MAP {'extreme_heat_days': extreme_heat_days, 'extreme_cold_days': extreme_cold_days,
                'heavy_rain_days': heavy_rain_days}
    FROM {{annual_extreme_trend}}
)
SELECT dataset, city, period, unnest(map_keys(numbers)) AS measure,
       unnest(map_values(numbers)) AS amount, NULL::DATE AS on_date
FROM records
