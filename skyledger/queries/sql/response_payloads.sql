SELECT response_id AS payload_id, city,
       CASE WHEN json_valid(body) THEN from_json(body -> 'daily', '{
           "time": ["VARCHAR"], "temperature_2m_max": ["DOUBLE"], "temperature_2m_min": ["DOUBLE"],
           "temperature_2m_mean": ["DOUBLE"], "precipitation_sum": ["DOUBLE"],
           "windspeed_10m_max": ["DOUBLE"], "relative_humidity_2m_mean": ["DOUBLE"],
           "surface_pressure_mean": ["DOUBLE"], "weathercode": ["INTEGER"]
       }') END AS daily
FROM responses
WHERE http_status = 200
