SELECT city, month, count(DISTINCT year)::INT AS year_count,
       {{mean(temp_avg)}} AS normal_temp, {{mean(temp_max)}} AS normal_high,
       {{mean(temp_min)}} AS normal_low, {{mean(humidity)}} AS normal_humidity,
       {{ratio(precipitation, year_count)}} AS normal_precipitation
FROM {{clean_rows}}
GROUP BY city, month
