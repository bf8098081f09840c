SELECT msg_partition, msg_offset, m.payment_id, count(landed_at) AS confirmations,
    min(landed_at) AS confirmed_at
FROM topic_payments m
LEFT JOIN file_payments l ON l.payment_id = m.payment_id
    AND abs(epoch_us(landed_at) - epoch_us(msg_timestamp)) <= 48 * 3600000000
WHERE m.payment_id IS NOT NULL AND msg_timestamp IS NOT NULL
GROUP BY ALL
