SELECT city, last_seen, resumed_at,
       (epoch_us(coalesce(resumed_at, feed_time)) - epoch_us(last_seen)) / 3600e6 AS silent_hours
FROM (
    SELECT city, received_at AS last_seen, max(received_at) OVER () AS feed_time,
           lead(received_at) OVER (PARTITION BY city ORDER BY received_at) AS resumed_at
    FROM observation_feed
)
WHERE silent_hours > 48
