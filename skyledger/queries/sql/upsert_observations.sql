SELECT *, NULL::BIGINT AS update_id
FROM observations
ANTI JOIN observation_feed USING (city, lat, lon, date)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at)
FROM {{standing_updates}}
