SELECT country,
    to_timestamp(300 * (floor(epoch_us(payment_date) / 3e8) - steps_back)) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end, sum(amount) AS sales, count(*) AS orders,
    count(*) OVER (PARTITION BY country) AS active_windows
FROM (SELECT *, unnest([0, 1]) AS steps_back FROM payment_history)
WHERE payment_date IS NOT NULL AND amount IS NOT NULL
GROUP BY country, window_start
QUALIFY 1 = row_number() OVER (PARTITION BY country ORDER BY sales DESC, window_start)
