SELECT msg_partition, msg_offset, if(is_valid, 'payments', 'dead_letters') AS destination,
    if(is_valid, payment_id, NULL) AS payment_id, if(is_valid, amount, NULL) AS amount,
    if(is_valid, NULL, octet_length(msg_value)) AS raw_bytes
FROM (
    SELECT *, payment_id IS NOT NULL AND customer_id IS NOT NULL AND payment_date IS NOT NULL
        AND country IS NOT NULL AND isfinite(amount) AS is_valid
    FROM live_payments
)
