SELECT request_id, result.*
FROM lookup_requests
JOIN {{monthly_precipitation}} AS result USING (city, year)
WHERE route = 'monthly_precipitation'
