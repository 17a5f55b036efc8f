SELECT (row_number() OVER (ORDER BY first_rows))::INT AS seq, *
FROM (SELECT * FROM {{clean_rows}} ORDER BY ALL LIMIT 4) AS first_rows
