WITH given AS MATERIALIZED {{corrected_clean_rows}}
SELECT dataset, city, period, measure, earlier.amount AS old_amount, later.amount AS new_amount,
       earlier.on_date AS old_date, later.on_date AS new_date
FROM {{flat_result_numbers}} earlier
FULL JOIN {{flat_result_numbers with clean_rows=given_rows}} later
    USING (dataset, city, period, measure)
