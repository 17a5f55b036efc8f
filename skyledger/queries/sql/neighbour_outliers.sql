SELECT city, date, lat, lon, temp_avg, cell_rows, middle::DOUBLE AS cell_median,
       (temp_avg::DECIMAL(9, 2) - middle)::DOUBLE AS deviation
FROM (
    SELECT *, count(*) OVER cell AS cell_rows, median(temp_avg::DECIMAL(9, 2)) OVER cell AS middle
    FROM {{clean_rows}}
    WINDOW cell AS (PARTITION BY date, floor(lat), floor(lon))
)
WHERE cell_rows >= 3 AND abs(deviation) > 6
