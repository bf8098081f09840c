-- The data lines of the export files with their payment fields.
WITH split AS (
    SELECT *, regexp_extract_all('|' || line_text, '\|("(?:[^"\\]|\\.)*"|[^|]*)', 1) AS raw_cells,
        [
            nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '\"', '"'), cell), '')
            FOR cell IN raw_cells
        ] AS cells
    FROM payment_file_lines
    WHERE line_no != 1 AND trim(line_text, ' ') != ''
)
SELECT file_name, line_no, line_text, landed_at, len(cells) AS cell_count,
    if(cells[1] ~ '[+-]?\d+', try_cast(cells[1] AS BIGINT), NULL) AS payment_id,
    if(cells[2] ~ '[+-]?\d+', try_cast(cells[2] AS BIGINT), NULL) AS customer_id,
    if(cells[3] ~ '[\d.eE+-]+', try_cast(cells[3] AS FLOAT), NULL) AS amount,
    cells[4] AS payment_date, cells[5] AS city, cells[6] AS district, cells[7] AS country
FROM split
