SELECT msg_partition, msg_offset, payment_id, customer_id, amount, past_max, past_orders
FROM live_payments
JOIN (
    SELECT customer_id, max(amount) AS past_max, count(amount) AS past_orders
    FROM payment_history
    GROUP BY customer_id
) USING (customer_id)
WHERE past_orders >= 5 AND amount > past_max
