WITH standing AS (
    SELECT *, max(high) OVER earlier AS best_high, min(low) OVER earlier AS best_low
    FROM {{daily_rows}}
    WINDOW earlier AS (
        PARTITION BY city, month(date) ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY year(date) > min(year(date)) OVER (PARTITION BY city, month(date))
)
SELECT city, date, 'high' AS kind, high AS record_temp, best_high AS previous_record
FROM standing WHERE high > best_high
UNION ALL
SELECT city, date, 'low', low, best_low
FROM standing WHERE low < best_low
