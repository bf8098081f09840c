SELECT window_start, window_end, country, sum(amount) AS sales, count(amount) AS orders
FROM windowed_live_payments
GROUP BY ALL
