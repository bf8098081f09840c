SELECT msg_partition, msg_offset, msg_timestamp, newest_before,
    (epoch_us(newest_before) - epoch_us(msg_timestamp)) // 1000000 AS late_seconds, amount, country
FROM (
    SELECT *, max(msg_timestamp) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before
    FROM live_payments
)
WHERE msg_timestamp < newest_before - INTERVAL 10 MINUTE
