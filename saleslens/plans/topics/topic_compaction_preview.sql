WITH marked AS (
    SELECT *, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size,
        msg_key IS NOT NULL AND msg_offset = max(msg_offset) OVER same_key AS is_last,
        is_last AND msg_value IS NOT NULL AS is_kept,
        msg_timestamp IS DISTINCT FROM max(msg_timestamp) OVER same_key AS is_old
    FROM live_messages
    WINDOW same_key AS (PARTITION BY topic, msg_partition, msg_key)
)
SELECT topic, msg_partition, count(*) AS messages, sum(size)::BIGINT AS bytes,
    count(*) FILTER (is_kept) AS kept_messages, sum(if(is_kept, size, 0))::BIGINT AS kept_bytes,
    count(*) - count(msg_key) AS unkeyed,
    count(*) FILTER (is_last AND NOT is_kept) AS deleted_keys,
    count(*) FILTER (is_last AND is_old) AS stale_keys
FROM marked
GROUP BY ALL
