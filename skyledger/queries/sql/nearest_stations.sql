SELECT city,
       (row_number() OVER (PARTITION BY city ORDER BY round(km * 1000), neighbour))::INT AS place,
       neighbour, round(km * 1000) / 1000 AS distance_km
FROM {{station_distances}}
QUALIFY place <= 3
