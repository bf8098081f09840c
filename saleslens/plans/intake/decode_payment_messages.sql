SELECT msg_partition, msg_offset, msg_timestamp,
    payment_id, customer_id, amount, payment_date, city, district, country
FROM topic_payments
