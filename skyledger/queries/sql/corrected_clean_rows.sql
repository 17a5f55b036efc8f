SELECT * EXCLUDE (update_id)
FROM {{upsert_observations}}
WHERE {{is_clean()}}
