SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY amount NULLS FIRST, payment_id NULLS FIRST)
        AS row_no,
    payment_id, amount
FROM payment_history
