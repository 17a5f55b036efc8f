SELECT city, coalesce(label, '未知') AS weather, count(*) AS day_count,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM {{flatten_daily_payloads}}
LEFT JOIN {{weather_labels}} USING (weathercode)
GROUP BY city, label
