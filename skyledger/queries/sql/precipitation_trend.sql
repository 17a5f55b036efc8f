SELECT city, year, seq, amount AS total_precipitation,
       coalesce({{minus(amount, previous)}}, 0) AS precip_change,
       {{minus(end_precip, start_precip)}} AS total_change, start_precip, end_precip
FROM (
    SELECT *, (row_number() OVER years)::INT AS seq, lag(amount) OVER years AS previous,
           arg_min(amount, year) OVER (PARTITION BY city) AS start_precip,
           arg_max(amount, year) OVER (PARTITION BY city) AS end_precip
    FROM (SELECT city, year, {{total(precipitation)}} AS amount FROM {{clean_rows}} GROUP BY ALL)
    WINDOW years AS (PARTITION BY city ORDER BY year)
)
