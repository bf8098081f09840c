WITH entries AS (
    SELECT payment_id, customer_id, amount, payment_date
    FROM payment_history
    WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL AND isfinite(amount)
), charges AS (
    SELECT customer_id, -amount AS amount, payment_date, max(payment_id) AS charge_id
    FROM entries
    WHERE entries.amount > 0
    GROUP BY ALL
)
SELECT r.*, charge_id, c.payment_date AS charge_date
FROM (SELECT * FROM entries WHERE amount < 0) r
ASOF LEFT JOIN charges c
    ON c.customer_id = r.customer_id AND c.amount = r.amount AND r.payment_date >= c.payment_date
