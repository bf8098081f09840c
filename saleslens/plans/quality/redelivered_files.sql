SELECT file_name,
    first_value(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name)
        AS original_file,
    len(content) AS data_lines
FROM (
    SELECT file_name, min(landed_at) AS landed_at,
        list(line_text ORDER BY line_text) FILTER (line_no != 1 AND trim(line_text, ' ') != '')
            AS content
    FROM payment_file_lines
    GROUP BY file_name
)
WHERE len(content) > 0
QUALIFY file_name != original_file
