SELECT city, date, payload_id, temp_avg, temp_max, temp_min, humidity, precipitation, wind_speed,
       pressure
FROM {{normalized_days}}
ANTI JOIN observations USING (city, date)
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY payload_id DESC, seq DESC) = 1
