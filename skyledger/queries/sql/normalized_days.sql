SELECT payload_id, seq, city, date, year(date)::INT AS year, month(date)::INT AS month,
       {{rounded(temperature_2m_mean, 1)}} AS temp_avg,
       {{rounded(temperature_2m_max, 1)}} AS temp_max,
       {{rounded(temperature_2m_min, 1)}} AS temp_min,
       {{rounded(relative_humidity_2m_mean, 1)}} AS humidity,
       coalesce({{rounded(precipitation_sum, 1)}}, 0) AS precipitation,
       coalesce({{rounded(windspeed_10m_max, 3.6)}}, 0) AS wind_speed,
       ['北', '东北', '东', '东南', '南', '西南', '西', '西北']
           [('0x' || md5(date::VARCHAR || city)[:8])::BIGINT % 8 + 1] AS wind_direction,
       {{rounded(surface_pressure_mean, 1)}} AS pressure,
       coalesce(label, '未知') AS weather, lat, lon
FROM {{complete_days}}
JOIN stations USING (city)
LEFT JOIN {{weather_labels}} USING (weathercode)
