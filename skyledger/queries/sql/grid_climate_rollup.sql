SELECT year, grain, south::INT AS south, west::INT AS west, count(*) AS city_count,
       avg(temp) AS avg_temp, avg(rain) AS avg_daily_precipitation
FROM (
    SELECT year, temp, rain, unnest(['cell', 'block', 'all']) AS grain,
           unnest([floor(lat), floor(lat / 5) * 5, -90]) AS south,
           unnest([floor(lon), floor(lon / 5) * 5, -180]) AS west
    FROM (
        SELECT city, year, avg(temp_avg) AS temp, avg(precipitation) AS rain
        FROM {{clean_rows}} GROUP BY city, year
    )
    JOIN stations USING (city)
)
GROUP BY ALL
