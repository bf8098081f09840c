SELECT window_start, window_end, customer_id, count(DISTINCT payment_id) AS payments,
    max(amount) AS largest_amount
FROM windowed_live_payments
WHERE payment_id IS NOT NULL AND customer_id IS NOT NULL AND amount > 0
GROUP BY ALL
HAVING payments >= 3
