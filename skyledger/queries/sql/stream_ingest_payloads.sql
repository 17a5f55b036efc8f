SELECT * EXCLUDE (year, month, wind_direction)
FROM {{normalized_days}}
WHERE {{is_clean()}}
