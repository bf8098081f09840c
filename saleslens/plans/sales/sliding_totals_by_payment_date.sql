SELECT to_timestamp(300 * (floor(epoch_us(payment_date) / 3e8) - steps_back)) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    country, sum(amount) AS sales, count(amount) AS orders
FROM (SELECT *, unnest([0, 1]) AS steps_back FROM topic_payments WHERE payment_date IS NOT NULL)
GROUP BY window_start, country
