SELECT *
FROM {{city_avg_temp}}
QUALIFY year = max(year) OVER ()
