SELECT *
FROM observation_feed
WHERE {{is_clean()}}
