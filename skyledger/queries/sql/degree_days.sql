SELECT city, year(date)::INT AS year, count(*)::INT AS day_count,
       sum(greatest(18 - temp, 0)) AS heating_degree_days,
       sum(greatest(temp - 18, 0)) AS cooling_degree_days
FROM {{daily_rows}}
GROUP BY ALL
