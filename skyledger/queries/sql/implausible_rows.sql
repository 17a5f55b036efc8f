SELECT city, date, temp_avg, temp_max, temp_min, wind_speed,
       temp_avg NOT BETWEEN temp_min AND temp_max AS bad_order,
       temp_max NOT BETWEEN -50 AND 55 OR temp_min NOT BETWEEN -50 AND 55 AS bad_extreme,
       wind_speed NOT BETWEEN 0 AND 75 AS bad_wind
FROM {{clean_rows}}
WHERE bad_order OR bad_extreme OR bad_wind
