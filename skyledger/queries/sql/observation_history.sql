SELECT update_id, city, lat, lon, date, (row_number() OVER versions)::INT AS version_no,
       received_at AS valid_from, lead(received_at) OVER versions AS valid_to,
       temp_avg, precipitation, {{minus(temp_avg, lag(temp_avg) OVER versions)}} AS temp_change
FROM (SELECT DISTINCT * FROM observation_feed)
WINDOW versions AS (PARTITION BY city, lat, lon, date ORDER BY received_at, update_id)
