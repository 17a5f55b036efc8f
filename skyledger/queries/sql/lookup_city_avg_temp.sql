SELECT request_id, result.*
FROM lookup_requests
JOIN {{city_avg_temp}} AS result USING (city)
WHERE route = 'city_avg_temp'
