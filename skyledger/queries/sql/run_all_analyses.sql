WITH given AS MATERIALIZED {{load_published_csv}}
SELECT * FROM {{flat_result_numbers with clean_rows=given_rows}}
UNION ALL
SELECT * FROM {{trend_numbers with clean_rows=given_rows}}
