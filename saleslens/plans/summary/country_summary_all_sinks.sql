SELECT 'console' AS sink, country, sales, orders FROM country_summary_console WHERE row_no <= 25
UNION ALL
SELECT 'file', country, sales, orders FROM country_summary_csv
UNION ALL
SELECT 'topic', country, sales, orders FROM country_summary_console
