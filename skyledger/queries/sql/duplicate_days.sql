SELECT city, lat, lon, date, count(*) AS row_count, count(DISTINCT whole_row) AS version_count,
       {{minus(max(temp_avg), min(temp_avg))}} AS temp_spread
FROM observations AS whole_row
GROUP BY city, lat, lon, date
HAVING row_count > 1
