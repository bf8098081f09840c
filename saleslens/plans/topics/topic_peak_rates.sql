SELECT topic, msg_partition, first(minute ORDER BY messages DESC, minute) AS peak_minute,
    max(messages) AS peak_messages, avg(messages) AS mean_messages,
    first(minute ORDER BY bytes DESC, minute) AS peak_bytes_minute, max(bytes) AS peak_bytes,
    count(*) AS active_minutes
FROM (
    SELECT topic, msg_partition, to_timestamp(60 * floor(epoch_us(msg_timestamp) / 6e7)) AS minute,
        count(*) AS messages,
        sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0))::BIGINT
            AS bytes
    FROM (SELECT * FROM payment_messages UNION ALL SELECT * FROM live_messages)
    WHERE msg_timestamp IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
