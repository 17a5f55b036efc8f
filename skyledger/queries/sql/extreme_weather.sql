SELECT city,
       {{mean(extreme_heat_days)}} AS avg_extreme_heat_days,
       {{mean(extreme_cold_days)}} AS avg_extreme_cold_days,
       {{mean(heavy_rain_days)}} AS avg_heavy_rain_days
FROM {{annual_extreme_trend}}
GROUP BY city
