SELECT *
FROM observation_feed
QUALIFY row_number() OVER (
    PARTITION BY city, lat, lon, date ORDER BY received_at DESC, update_id DESC
) = 1
