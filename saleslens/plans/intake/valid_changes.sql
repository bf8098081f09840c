SELECT payment_id, customer_id, amount, payment_date, city, district, country
FROM topic_payments
WHERE payment_id IS NOT NULL AND customer_id IS NOT NULL AND payment_date IS NOT NULL
    AND country IS NOT NULL AND isfinite(amount)
QUALIFY 1 = row_number() OVER (
    PARTITION BY payment_id
    ORDER BY msg_timestamp DESC NULLS LAST, msg_partition DESC, msg_offset DESC
)
