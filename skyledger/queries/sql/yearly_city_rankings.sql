SELECT year, category,
       (row_number() OVER (PARTITION BY year, category ORDER BY direction * amount, city))::INT
           AS place,
       city, amount
FROM (
    SELECT year, city, unnest(['warmest', 'coldest', 'wettest']) AS category,
           unnest([temp, temp, rain]) AS amount, unnest([-1, 1, -1]) AS direction
    FROM {{complete_years}}
)
QUALIFY place <= 10
