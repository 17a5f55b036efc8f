WITH given AS MATERIALIZED {{collect_and_clean}},
amounts(stages, dataset, city, amount) AS (
    SELECT ['raw'], 'observations', city, temp_avg FROM {{collect_observations}}
    UNION ALL
    SELECT ['clean', 'published'], 'observations', city, temp_avg FROM given
    UNION ALL
    SELECT * FROM {{result_amounts with clean_rows=given_rows}}
),
outputs(stages, datasets) AS (VALUES
    (['raw', 'clean', 'published'], ['observations']),
    (['saved', 'stored'], ['city_avg_temp', 'city_temp_extremes', 'monthly_precipitation',
                           'seasonal_comparison', 'extreme_weather', 'city_humidity',
                           'wind_stats']),
    (['saved'], ['temp_trend', 'precipitation_trend', 'annual_extreme_trend'])
)
SELECT stage, dataset, count(city) AS row_count, count(DISTINCT city) AS city_count,
       coalesce({{total(amount)}}, 0) AS check_sum
FROM (
    SELECT stage, unnest(datasets) AS dataset FROM (SELECT unnest(stages) AS stage, * FROM outputs)
)
LEFT JOIN (SELECT unnest(stages) AS stage, * FROM amounts) USING (stage, dataset)
GROUP BY stage, dataset
