SELECT city, count(*) AS attempts, count(*) FILTER (is_usable) AS usable,
       count(*) FILTER (http_status = 200 AND NOT is_usable) AS unusable,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status NOT IN (200, 429)) AS failed,
       count(*) FILTER (http_status IS NULL) AS timed_out,
       max(fetched_at) FILTER (is_usable) AS last_usable_at
FROM (
    SELECT *, response_id IN (SELECT response_id FROM {{parse_responses}}) AS is_usable
    FROM responses
)
GROUP BY city
