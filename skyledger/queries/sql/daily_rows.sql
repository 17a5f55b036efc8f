SELECT city, date, avg(temp_avg) AS temp, {{mean(temp_avg)}} AS rounded_temp,
       max(temp_max) AS high, min(temp_min) AS low, max(precipitation) AS rain
FROM {{clean_rows}}
GROUP BY city, date
