SELECT a.city, b.city AS neighbour, {{distance(a.lat, a.lon, b.lat, b.lon)}} AS km
FROM stations AS a
JOIN stations AS b ON a.city <> b.city
