WITH records AS (
    SELECT [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM csv_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,)*')
), typed AS (
    SELECT nullif(f[1], '') AS city,
           CASE WHEN {{is_date(f[2])}} THEN try_cast(f[2] AS DATE) END AS date,
           {{integer(f[3])}} AS year, {{integer(f[4])}} AS month,
           {{number(f[5])}} AS temp_avg, {{number(f[6])}} AS temp_max, {{number(f[7])}} AS temp_min,
           {{number(f[8])}} AS humidity, {{number(f[9])}} AS precipitation,
           {{number(f[10])}} AS wind_speed, nullif(f[11], '') AS wind_direction,
           {{number(f[12])}} AS pressure, nullif(f[13], '') AS weather,
           {{number(f[14])}} AS lat, {{number(f[15])}} AS lon
    FROM records
)
SELECT *
FROM typed
WHERE COLUMNS(* EXCLUDE (wind_direction, weather)) IS NOT NULL
