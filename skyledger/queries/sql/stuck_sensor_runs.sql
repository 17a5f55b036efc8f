WITH site_days AS (
    SELECT city, lat, lon, date, max(temp_avg) AS temp FROM {{clean_rows}} GROUP BY ALL
), starts AS (
    SELECT *,
           (lag(date) OVER site = date - 1 AND lag(temp) OVER site = temp) IS NOT TRUE AS is_start
    FROM site_days
    WINDOW site AS (PARTITION BY city, lat, lon ORDER BY date)
), runs AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY city, lat, lon ORDER BY date) AS run FROM starts
)
SELECT city, lat, lon, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS day_count,
       min(temp) AS temp_avg
FROM runs
GROUP BY city, lat, lon, run
HAVING day_count >= 5
