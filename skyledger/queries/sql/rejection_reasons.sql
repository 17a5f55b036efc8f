SELECT city, field, count(*) AS row_count,
       count(*) FILTER (reading IS NULL OR isnan(reading)) AS missing_rows,
       count(*) FILTER (reading < low) AS low_rows,
       count(*) FILTER (NOT isnan(reading) AND (reading > high OR reading = 'inf')) AS high_rows,
       count(*) FILTER (is_kept) AS kept_rows
FROM (
    SELECT city, {{is_clean()}} AS is_kept,
           unnest(['temp_avg', 'humidity', 'precipitation', 'pressure']) AS field,
           unnest([temp_avg, humidity, precipitation, pressure]) AS reading,
           unnest([-50, 0, 0, 900]) AS low,
           unnest([55, 100, NULL, 1100]) AS high
    FROM observations
)
GROUP BY city, field
