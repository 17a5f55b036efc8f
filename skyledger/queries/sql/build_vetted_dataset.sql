WITH stuck AS MATERIALIZED {{stuck_sensor_runs}},
outliers AS MATERIALIZED {{neighbour_outliers}},
checked AS (
    SELECT o AS whole_row, o.*,
           CASE WHEN {{is_clean()}} IS NOT TRUE THEN 'out_of_range'
                WHEN temp_avg NOT BETWEEN temp_min AND temp_max OR temp_max NOT BETWEEN -50 AND 55
                     OR temp_min NOT BETWEEN -50 AND 55 OR wind_speed NOT BETWEEN 0 AND 75
                THEN 'implausible'
                WHEN EXISTS (FROM stuck s
                             WHERE s.city = o.city AND s.lat = o.lat AND s.lon = o.lon
                               AND o.date > s.start_date AND o.date <= s.end_date) THEN 'stuck'
                WHEN EXISTS (FROM outliers n
                             WHERE n.city = o.city AND n.lat = o.lat AND n.lon = o.lon
                               AND n.date = o.date AND n.temp_avg = o.temp_avg) THEN 'outlier'
           END AS fault
    FROM observations o
)
SELECT * EXCLUDE (whole_row, fault),
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(DISTINCT whole_row) OVER reading > 1 THEN 'conflict'
            WHEN row_number() OVER reading > 1 THEN 'copy'
            ELSE 'kept'
       END AS verdict
FROM checked
WINDOW reading AS (PARTITION BY city, lat, lon, date, fault)
