SELECT row_no, nullif(regexp_replace(country, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS country,
    sales, orders
FROM country_summary_console
