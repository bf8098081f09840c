SELECT *, lag(payment_id) OVER charges AS previous_payment_id,
    lag(payment_date) OVER charges AS previous_payment_date
FROM (SELECT DISTINCT payment_id, customer_id, amount, payment_date FROM payment_history)
WHERE payment_id IS NOT NULL AND customer_id IS NOT NULL AND payment_date IS NOT NULL AND amount > 0
WINDOW charges AS (PARTITION BY customer_id, amount ORDER BY payment_date, payment_id)
QUALIFY previous_payment_id != payment_id
    AND previous_payment_date >= payment_date - INTERVAL 10 MINUTE
