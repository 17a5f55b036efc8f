SELECT city, lat, lon
FROM stations
ANTI JOIN observations USING (city)
