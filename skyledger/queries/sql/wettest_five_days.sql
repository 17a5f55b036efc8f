SELECT city, year(date)::INT AS year, total::DOUBLE AS precipitation, date AS end_date
FROM (
    SELECT city, date, sum(rain::DECIMAL(18, 1)) OVER last_days AS total
    FROM {{daily_rows}}
    WINDOW last_days AS (PARTITION BY city ORDER BY date RANGE INTERVAL 4 DAYS PRECEDING)
    QUALIFY count(*) OVER last_days = 5
)
QUALIFY row_number() OVER (PARTITION BY city, year(date) ORDER BY total DESC, date DESC) = 1
