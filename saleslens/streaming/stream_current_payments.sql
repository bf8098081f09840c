SELECT decode(m.msg_key, 'replace') AS msg_key, msg_timestamp,
    payment_id, customer_id, amount, payment_date, city, district, country
FROM live_payments m
WHERE m.msg_key IS NOT NULL
QUALIFY msg_value IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY m.msg_key
    ORDER BY msg_timestamp DESC NULLS LAST, msg_partition DESC, msg_offset DESC
)
