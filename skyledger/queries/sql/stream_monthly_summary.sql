SELECT city, year, month, count(*) AS row_count, {{mean(temp_avg)}} AS avg_temp,
       {{total(precipitation)}} AS precipitation
FROM {{standing_updates}}
WHERE {{is_clean()}}
GROUP BY city, year, month
