SELECT decode(msg_key, 'replace') AS msg_key, msg_timestamp, payment_id, amount, country
FROM (
    SELECT DISTINCT msg_key, msg_value, msg_timestamp, payment_id, amount, country
    FROM live_payments
)
