SELECT nullif(COLUMNS(* EXCLUDE (temp_ok, humidity_ok, precipitation_ok, pressure_ok)), '')
FROM {{checked_csv_rows}}
WHERE temp_ok AND humidity_ok AND precipitation_ok AND pressure_ok
