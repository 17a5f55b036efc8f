WITH grid AS (
    SELECT grid_lat, unnest(generate_series(-360, 359)) / 2 AS grid_lon
    FROM (SELECT unnest(generate_series(-180, 180)) / 2 AS grid_lat)
), reach AS (
    SELECT city, grid_lat, grid_lon, {{distance(lat, lon, grid_lat, grid_lon)}} AS km
    FROM stations
    JOIN grid ON grid_lat BETWEEN lat - 1 AND lat + 1
)
SELECT year, grid_lat, grid_lon, count(*) AS station_count,
       sum(unrounded_temp / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS avg_temp
FROM reach
JOIN {{complete_years}} USING (city)
WHERE km <= 100
GROUP BY year, grid_lat, grid_lon
