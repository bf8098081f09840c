WITH newest AS (
    SELECT * FROM file_payments
    QUALIFY 1 = row_number() OVER (
        PARTITION BY payment_id ORDER BY landed_at DESC, file_name DESC, line_no DESC
    )
)
SELECT msg_partition, msg_offset, payment_id,
    coalesce(sent.customer_id, newest.customer_id) AS customer_id,
    coalesce(sent.amount, newest.amount) AS amount,
    coalesce(sent.country, newest.country) AS country,
    concat_ws(',',
        if(sent.customer_id IS NULL AND newest.customer_id IS NOT NULL, 'customer_id', NULL),
        if(sent.amount IS NULL AND newest.amount IS NOT NULL, 'amount', NULL),
        if(sent.country IS NULL AND newest.country IS NOT NULL, 'country', NULL)
    ) AS filled_fields
FROM topic_payments AS sent JOIN newest USING (payment_id)
WHERE filled_fields != ''
