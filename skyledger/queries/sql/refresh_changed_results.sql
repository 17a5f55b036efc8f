SELECT city, year, old_avg_temp, new_avg_temp, old_precipitation, new_precipitation,
       CASE WHEN old_avg_temp IS NOT DISTINCT FROM new_avg_temp
             AND old_precipitation IS NOT DISTINCT FROM new_precipitation THEN 'unchanged'
            WHEN old_avg_temp IS NULL THEN 'inserted'
            WHEN new_avg_temp IS NULL THEN 'deleted'
            ELSE 'updated' END AS outcome
FROM (SELECT DISTINCT city, year FROM observation_feed)
LEFT JOIN (
    SELECT city, year, {{mean(temp_avg)}} AS old_avg_temp,
           {{total(precipitation)}} AS old_precipitation
    FROM {{clean_rows}} GROUP BY city, year
) USING (city, year)
LEFT JOIN (
    SELECT city, year, {{mean(temp_avg)}} AS new_avg_temp,
           {{total(precipitation)}} AS new_precipitation
    FROM {{upsert_observations}} WHERE {{is_clean()}} GROUP BY city, year
) USING (city, year)
