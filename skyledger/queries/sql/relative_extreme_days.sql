WITH dates AS (
    SELECT *, month(date) AS month FROM {{daily_rows}}
), limits AS (
    SELECT city, month,
           list(high ORDER BY high)[(9 * count(*) + 9) // 10] AS warm_limit,
           list(low ORDER BY low)[(count(*) + 9) // 10] AS cold_limit
    FROM dates
    GROUP BY city, month
)
SELECT city, year(date)::INT AS year, count(*)::INT AS day_count,
       count_if(high > warm_limit)::INT AS warm_days, count_if(low < cold_limit)::INT AS cold_nights
FROM dates
JOIN limits USING (city, month)
GROUP BY ALL
