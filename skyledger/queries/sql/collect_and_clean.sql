SELECT *
FROM {{collect_observations}}
WHERE {{is_clean()}}
