SELECT city, year::INT AS year, dayofyear(make_date(year, 12, 31))::INT AS expected_days,
       count(DISTINCT date)::INT AS raw_days,
       (count(DISTINCT date) FILTER ({{is_clean()}}))::INT AS clean_days,
       clean_days / expected_days AS completeness
FROM (SELECT city, unnest(generate_series(2020, 2025)) AS year FROM stations)
LEFT JOIN observations USING (city, year)
GROUP BY city, year
