SELECT payload_id, city, daily,
       CASE WHEN daily IS NULL THEN 'no_daily'
            WHEN coalesce(len(daily.time), 0) = 0 THEN 'no_dates'
            WHEN list_count(lengths) < 8 THEN 'missing_array'
            WHEN list_min(lengths) < len(daily.time) THEN 'short_array'
            WHEN len([t FOR t IN daily.time IF {{is_date(t)}}]) < len(daily.time) THEN 'bad_date'
            ELSE 'usable' END AS verdict
FROM (
    SELECT *,
           [len(daily.temperature_2m_max), len(daily.temperature_2m_min),
            len(daily.temperature_2m_mean), len(daily.precipitation_sum),
            len(daily.windspeed_10m_max), len(daily.relative_humidity_2m_mean),
            len(daily.surface_pressure_mean), len(daily.weathercode)] AS lengths
    FROM {{landed_answers}}
)
