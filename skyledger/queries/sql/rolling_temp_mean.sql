SELECT city, date, temp AS day_temp, (count(*) OVER last_days)::INT AS window_days,
       avg(temp) OVER last_days AS rolling_temp
FROM {{daily_rows}}
WINDOW last_days AS (PARTITION BY city ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
