WITH yearly AS {{complete_years}}
SELECT *
FROM (
    SELECT city, count(*)::INT AS year_count, 10 * regr_slope(temp, year) AS slope_per_decade
    FROM yearly GROUP BY city HAVING year_count >= 3
)
JOIN (
    SELECT city, 10 * median((b.temp - a.temp) / (b.year - a.year)) AS median_slope_per_decade
    FROM yearly AS a JOIN yearly AS b USING (city)
    WHERE a.year < b.year
    GROUP BY city
) USING (city)
