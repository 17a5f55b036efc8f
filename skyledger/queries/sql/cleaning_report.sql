SELECT count(*) AS total_rows,
       count(*) FILTER (temp_ok AND humidity_ok AND precipitation_ok AND pressure_ok) AS kept_rows,
       total_rows - kept_rows AS removed_rows,
       count(*) FILTER (NOT temp_ok) AS bad_temp_avg,
       count(*) FILTER (NOT humidity_ok) AS bad_humidity,
       count(*) FILTER (NOT precipitation_ok) AS bad_precipitation,
       count(*) FILTER (NOT pressure_ok) AS bad_pressure
FROM {{checked_csv_rows}}
