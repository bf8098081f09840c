SELECT row_number() OVER (ORDER BY sales DESC NULLS LAST, country NULLS LAST) AS row_no, *
FROM (
    SELECT country, try_cast(replace(nullif(sales, 'NaN'), ',', '') AS DOUBLE) AS sales,
        replace(orders, ',', '')::BIGINT AS orders
    FROM country_summary_console
)
