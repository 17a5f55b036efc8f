SELECT city,
       max(temp_max) AS max_temp, first(date ORDER BY temp_max DESC, date DESC) AS max_temp_date,
       min(temp_min) AS min_temp, first(date ORDER BY temp_min, date DESC) AS min_temp_date
FROM {{clean_rows}}
GROUP BY city
