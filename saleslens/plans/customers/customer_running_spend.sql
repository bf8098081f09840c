SELECT payment_id, customer_id, payment_date, amount,
    sum(amount) OVER so_far AS spend_to_date, count(amount) OVER so_far AS orders_to_date,
    sum(amount) OVER (so_far RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS spend_24h
FROM payment_history
WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL
WINDOW so_far AS (PARTITION BY customer_id ORDER BY epoch_us(payment_date))
