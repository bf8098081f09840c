SELECT msg_partition, msg_offset,
    CASE
        WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'empty'
        WHEN len(missing) = 5 AND city IS NULL AND district IS NULL THEN 'unreadable'
        WHEN len(missing) > 0 THEN 'incomplete'
        WHEN NOT isfinite(amount) THEN 'not_finite'
        ELSE 'accepted'
    END AS verdict,
    if(verdict = 'incomplete', array_to_string(missing, ','), NULL) AS missing_fields
FROM (
    SELECT *, list_concat(
        if(payment_id IS NULL, ['payment_id'], []), if(customer_id IS NULL, ['customer_id'], []),
        if(amount IS NULL, ['amount'], []), if(payment_date IS NULL, ['payment_date'], []),
        if(country IS NULL, ['country'], [])
    ) AS missing
    FROM topic_payments
)
