SELECT payment_id, customer_id, amount, payment_date, city, district, country, msg_timestamp,
    count(*) OVER (PARTITION BY payment_id) AS messages
FROM topic_payments
WHERE payment_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY payment_id
    ORDER BY msg_timestamp DESC NULLS LAST, msg_partition DESC, msg_offset DESC
)
