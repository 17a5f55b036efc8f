WITH known AS (
    SELECT DISTINCT city, year FROM {{clean_rows}}
), questions AS (
    SELECT route, city, CASE WHEN route = 'monthly_precipitation' THEN year END AS year,
           count(*) AS request_count
    FROM lookup_requests
    GROUP BY 1, 2, 3
)
SELECT *,
       CASE WHEN route NOT IN ('city_avg_temp', 'monthly_precipitation', 'seasonal_comparison')
                THEN 'unknown_route'
            WHEN city NOT IN (SELECT city FROM known) THEN 'unknown_city'
            WHEN route = 'monthly_precipitation' AND NOT EXISTS (
                SELECT 1 FROM known WHERE known.city = asked.city AND known.year = asked.year
            ) THEN 'no_year' END AS reason,
       CASE WHEN city NOT IN (SELECT city FROM known) THEN (
           SELECT min(city) FROM known WHERE lower(trim(known.city)) = lower(trim(asked.city))
       ) END AS suggestion
FROM questions AS asked
WHERE reason IS NOT NULL
