SELECT city, year, avg(temp_avg) AS unrounded_temp, {{mean(temp_avg)}} AS temp,
       {{mean(precipitation)}} AS rain
FROM {{clean_rows}}
GROUP BY city, year
HAVING count(DISTINCT date) >= 300
