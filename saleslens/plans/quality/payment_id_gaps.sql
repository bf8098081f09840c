WITH neighbours AS (
    SELECT payment_id, lag(payment_id) OVER (ORDER BY payment_id) AS previous_id
    FROM (
        SELECT payment_id FROM payment_history
        UNION SELECT payment_id FROM topic_payments
        UNION SELECT payment_id FROM file_payments
    )
    WHERE payment_id IS NOT NULL
)
SELECT previous_id + 1 AS first_missing, payment_id - 1 AS last_missing,
    try(last_missing - previous_id) AS missing_ids
FROM neighbours
WHERE previous_id + 1 < payment_id
