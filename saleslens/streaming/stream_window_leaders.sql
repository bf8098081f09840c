SELECT window_start, window_end,
    row_number() OVER (PARTITION BY window_start ORDER BY sales DESC, country) AS row_no,
    country, sales, orders
FROM sliding_totals_restart
WHERE country IS NOT NULL AND orders > 0
QUALIFY row_no <= 10
