WITH spells AS (
    SELECT city, year(date) AS year, count(*) AS length, min(date) AS start_date,
           max(date) AS end_date
    FROM (
        SELECT *, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INT AS run
        FROM {{daily_rows}}
        WHERE rain < 1
    )
    GROUP BY city, year, run
)
SELECT city, year::INT AS year, coalesce(length, 0)::INT AS day_count, start_date, end_date
FROM (SELECT DISTINCT city, year FROM {{clean_rows}})
LEFT JOIN spells USING (city, year)
QUALIFY row_number() OVER (PARTITION BY city, year ORDER BY length DESC, start_date DESC) = 1
