SELECT * EXCLUDE (seq)
FROM {{normalized_days}}
