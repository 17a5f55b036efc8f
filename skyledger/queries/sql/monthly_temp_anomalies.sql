SELECT city, year, month, avg_temp, normal_temp, {{minus(avg_temp, normal_temp)}} AS anomaly
FROM (SELECT city, year, month, {{mean(temp_avg)}} AS avg_temp FROM {{clean_rows}} GROUP BY ALL)
JOIN {{monthly_normals}} USING (city, month)
