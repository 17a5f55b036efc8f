SELECT city, date, kind, lat, lon
FROM (
    SELECT city, date, 'heat' AS kind FROM {{clean_feed_rows}} WHERE temp_max > 35
    UNION SELECT city, date, 'cold' FROM {{clean_feed_rows}} WHERE temp_min < -10
    UNION SELECT city, date, 'heavy_rain' FROM {{clean_feed_rows}} WHERE precipitation > 50
)
LEFT JOIN stations USING (city)
