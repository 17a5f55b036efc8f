WITH RECURSIVE links AS MATERIALIZED (
    SELECT city, neighbour FROM {{station_distances}} WHERE km <= 25
), reachable(city, other) AS (
    SELECT city, city FROM stations
    UNION
    SELECT reachable.city, neighbour FROM reachable JOIN links ON links.city = other
)
SELECT city, min(other) AS region_name, count(*) AS station_count
FROM reachable
GROUP BY city
