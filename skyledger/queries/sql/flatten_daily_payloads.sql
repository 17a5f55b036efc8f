SELECT payload_id, seq::INT AS seq, city, daily.time[seq]::DATE AS date,
       daily.temperature_2m_max[seq] AS temperature_2m_max,
       daily.temperature_2m_min[seq] AS temperature_2m_min,
       daily.temperature_2m_mean[seq] AS temperature_2m_mean,
       daily.precipitation_sum[seq] AS precipitation_sum,
       daily.windspeed_10m_max[seq] AS windspeed_10m_max,
       daily.relative_humidity_2m_mean[seq] AS relative_humidity_2m_mean,
       daily.surface_pressure_mean[seq] AS surface_pressure_mean,
       daily.weathercode[seq] AS weathercode
FROM (
    SELECT *, generate_subscripts(daily.time, 1) AS seq
    FROM {{checked_payloads}}
    WHERE verdict = 'usable'
)
