SELECT DISTINCT update_id, city, date,
       CASE WHEN {{is_clean()}} THEN 'clean' ELSE 'quarantine' END AS destination,
       CASE WHEN (temp_avg BETWEEN -50 AND 55) IS NOT TRUE THEN 'temp_avg'
            WHEN (humidity BETWEEN 0 AND 100) IS NOT TRUE THEN 'humidity'
            WHEN (precipitation >= 0 AND isfinite(precipitation)) IS NOT TRUE THEN 'precipitation'
            WHEN (pressure BETWEEN 900 AND 1100) IS NOT TRUE THEN 'pressure' END AS failed_field
FROM observation_feed
