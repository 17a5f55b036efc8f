SELECT *,
       coalesce({{number(temp_avg)}} BETWEEN -50 AND 55, false) AS temp_ok,
       coalesce({{number(humidity)}} BETWEEN 0 AND 100, false) AS humidity_ok,
       coalesce({{number(precipitation)}} >= 0, false) AS precipitation_ok,
       coalesce({{number(pressure)}} BETWEEN 900 AND 1100, false) AS pressure_ok
FROM dirty_csv
