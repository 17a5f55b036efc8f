SELECT city, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS day_count,
       {{total(rain)}} AS precipitation
FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INT AS run
    FROM {{daily_rows with clean_rows=clean_feed_rows}}
    WHERE rain >= 1
)
GROUP BY city, run
