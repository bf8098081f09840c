SELECT to_timestamp(3600 * floor(epoch_us(payment_date) / 3.6e9)) AS hour_start, country,
    sum(amount) AS sales, count(amount) AS orders
FROM topic_payments
WHERE payment_date IS NOT NULL
GROUP BY ALL
