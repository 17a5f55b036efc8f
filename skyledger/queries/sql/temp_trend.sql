SELECT city, year, seq, avg_temp,
       coalesce({{minus(avg_temp, previous)}}, 0) AS temp_change,
       {{minus(end_temp, start_temp)}} AS total_change, start_temp, end_temp
FROM (
    SELECT *, (row_number() OVER years)::INT AS seq, lag(avg_temp) OVER years AS previous,
           arg_min(avg_temp, year) OVER (PARTITION BY city) AS start_temp,
           arg_max(avg_temp, year) OVER (PARTITION BY city) AS end_temp
    FROM {{city_avg_temp}}
    WINDOW years AS (PARTITION BY city ORDER BY year)
)
