SELECT city,
       {{mean(wind_speed)}} AS avg_wind_speed,
       {{rounded(max(wind_speed), 1)}} AS max_wind_speed,
       {{rounded(min(wind_speed), 1)}} AS min_wind_speed
FROM {{clean_rows}}
GROUP BY city
