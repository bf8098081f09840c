SELECT source_name, msg_partition, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets, coalesce(max(gap), 0) AS largest_gap,
    count(*) - count(msg_key) AS null_keys, count(*) - count(msg_value) AS null_values,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (
    SELECT *, msg_offset - 1 - lag(msg_offset) OVER (
        PARTITION BY source_name, msg_partition ORDER BY msg_offset
    ) AS gap
    FROM (
        SELECT 'payment_messages' AS source_name, * FROM payment_messages
        UNION ALL
        SELECT 'live_messages', * FROM live_messages
    )
)
GROUP BY ALL
