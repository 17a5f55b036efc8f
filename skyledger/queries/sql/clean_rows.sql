SELECT *
FROM observations
WHERE {{is_clean()}}
