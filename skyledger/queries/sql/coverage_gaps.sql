WITH gaps AS (
    SELECT city, lag(date) OVER (PARTITION BY city ORDER BY date) + 1 AS gap_start,
           date - 1 AS gap_end
    FROM {{daily_rows}}
    QUALIFY gap_start <= gap_end
)
SELECT gaps.city, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days,
       count(DISTINCT date)::INT AS rejected_days
FROM gaps
LEFT JOIN observations ON observations.city = gaps.city AND date BETWEEN gap_start AND gap_end
GROUP BY gaps.city, gap_start, gap_end
