SELECT country, sum(amount) AS sales, count(amount) AS orders,
    count(amount) FILTER (source_name = 'live_messages') AS live_orders,
    max(msg_timestamp) AS last_message_at
FROM decoded_messages
GROUP BY country
