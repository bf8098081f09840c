WITH lateness AS (
    SELECT amount, epoch_us(max(msg_timestamp) OVER earlier) - epoch_us(msg_timestamp) AS behind_us
    FROM live_payments
    WINDOW earlier AS (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT limit_minutes, count(behind_us) AS late_messages,
    late_messages / (SELECT nullif(count(msg_timestamp), 0) FROM live_messages) AS late_share,
    sum(amount) AS late_sales
FROM (SELECT unnest([1, 5, 10, 30, 60, 240]) AS limit_minutes)
LEFT JOIN lateness ON behind_us > limit_minutes::BIGINT * 60000000
GROUP BY limit_minutes
