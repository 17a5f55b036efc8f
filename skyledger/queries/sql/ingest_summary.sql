SELECT city, count(*) AS row_count, count(DISTINCT date) AS day_count,
       min(date) AS first_date, max(date) AS last_date,
       (SELECT count(*) FROM observations) AS total_rows, count(*) OVER () AS city_count
FROM observations
GROUP BY city
