SELECT request_id, result.*
FROM lookup_requests
JOIN {{seasonal_comparison}} AS result USING (city)
WHERE route = 'seasonal_comparison'
