WITH headers AS (
    SELECT file_name, bool_or(
        line_no = 1 AND lower(regexp_replace(line_text, '^\x{FEFF}', ''))
            = 'payment_id|customer_id|amount|payment_date|city|district|country'
    ) AS header_ok
    FROM payment_file_lines
    GROUP BY file_name
), lines AS (
    SELECT file_name, line_no,
        cell_count != 7 OR payment_id IS NULL OR customer_id IS NULL OR amount IS NULL
            OR payment_date IS NULL OR country IS NULL AS bad
    FROM file_payments
)
SELECT file_name, header_ok, count(line_no) AS data_lines, count(*) FILTER (bad) AS bad_lines,
    min(line_no) FILTER (bad) AS first_bad_line, header_ok AND bad_lines = 0 AS accepted
FROM headers LEFT JOIN lines USING (file_name)
GROUP BY file_name, header_ok
