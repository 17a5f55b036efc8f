WITH spans AS (
    SELECT *, lead(date) OVER series - date AS span, lead(temp) OVER series AS next_temp
    FROM {{daily_rows}}
    WINDOW series AS (PARTITION BY city ORDER BY date)
)
SELECT city, date, temp AS temp_avg, false AS is_filled FROM spans
UNION ALL
SELECT city, date + step::INT, temp + (next_temp - temp) * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM spans WHERE span <= 4)
