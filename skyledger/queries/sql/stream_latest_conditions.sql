SELECT city, date, update_id, received_at, temp_avg, temp_max, temp_min, humidity, precipitation,
       wind_speed, weather
FROM {{clean_feed_rows}}
QUALIFY row_number() OVER (
    PARTITION BY city ORDER BY date DESC, received_at DESC, update_id DESC
) = 1
