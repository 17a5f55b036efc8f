WITH extreme_dates AS (
    SELECT *, 'heat' AS kind FROM {{daily_rows}} WHERE high > 35
    UNION ALL
    SELECT *, 'cold' FROM {{daily_rows}} WHERE low < -10
)
SELECT city, kind, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS day_count,
       CASE kind WHEN 'heat' THEN max(high) ELSE min(low) END AS peak_temp
FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY city, kind ORDER BY date))::INT AS run
    FROM extreme_dates
)
GROUP BY city, kind, run
HAVING day_count >= 3
