SELECT *, row_number() OVER ranking AS row_no,
    sum(sales) OVER ranking / nullif(sum(sales) OVER (), 0) AS cumulative_share
FROM (
    SELECT customer_id, sum(amount) AS sales, count(*) AS orders,
        min(payment_date) AS first_payment, max(payment_date) AS last_payment
    FROM payment_history
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY customer_id
)
WINDOW ranking AS (ORDER BY sales DESC, customer_id)
