SELECT message_day, count(*) AS messages, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 600000000) AS over_limit,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_us,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_us,
    max(delay) AS max_delay_us
FROM (
    SELECT timezone('UTC', msg_timestamp)::DATE AS message_day,
        epoch_us(msg_timestamp) - epoch_us(payment_date) AS delay
    FROM topic_payments
)
WHERE delay IS NOT NULL
GROUP BY message_day
