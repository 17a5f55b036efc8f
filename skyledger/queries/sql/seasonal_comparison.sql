SELECT city, year,
       CASE WHEN month IN (3, 4, 5) THEN '春' WHEN month IN (6, 7, 8) THEN '夏'
            WHEN month IN (9, 10, 11) THEN '秋' ELSE '冬' END AS season,
       {{mean(temp_avg)}} AS avg_temp,
       {{total(precipitation)}} AS total_precipitation
FROM {{clean_rows}}
GROUP BY city, year, season
