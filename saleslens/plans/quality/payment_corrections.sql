SELECT payment_id, msg_partition, msg_offset, msg_timestamp,
    concat_ws(
        ',',
        if(customer_id IS DISTINCT FROM lag(customer_id) OVER versions, 'customer_id', NULL),
        if(amount IS DISTINCT FROM lag(amount) OVER versions, 'amount', NULL),
        if(payment_date IS DISTINCT FROM lag(payment_date) OVER versions, 'payment_date', NULL),
        if(city IS DISTINCT FROM lag(city) OVER versions, 'city', NULL),
        if(district IS DISTINCT FROM lag(district) OVER versions, 'district', NULL),
        if(country IS DISTINCT FROM lag(country) OVER versions, 'country', NULL)
    ) AS changed_fields,
    lag(amount) OVER versions AS old_amount, amount AS new_amount,
    lag(feed) OVER versions AS corrects
FROM (
    SELECT 'topic' AS feed, * FROM topic_payments
    UNION ALL BY NAME
    SELECT 'history' AS feed, * FROM payment_history
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY payment_date DESC, amount DESC, customer_id DESC, city DESC, district DESC,
            country DESC
    ) = 1
)
WHERE payment_id IS NOT NULL
WINDOW versions AS (
    PARTITION BY payment_id ORDER BY feed, msg_timestamp NULLS FIRST, msg_partition, msg_offset
)
QUALIFY row_number() OVER versions > 1 AND changed_fields != ''
