SELECT city, year, count(default_temp) AS default_rows, count(*) AS wide_rows,
       {{mean(default_temp)}} AS default_avg_temp, {{mean(temp_avg)}} AS wide_avg_temp
FROM (SELECT *, CASE WHEN pressure >= 900 THEN temp_avg END AS default_temp FROM observations)
WHERE temp_avg BETWEEN -50 AND 55 AND humidity BETWEEN 0 AND 100
  AND precipitation >= 0 AND isfinite(precipitation) AND pressure BETWEEN 500 AND 1100
GROUP BY city, year
HAVING wide_rows > default_rows
