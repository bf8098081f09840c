SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY sum(amount) DESC, customer_id) AS row_no,
    customer_id, sum(amount) AS sales, count(*) AS orders
FROM payment_history
WHERE customer_id IS NOT NULL AND amount IS NOT NULL
GROUP BY country, customer_id
QUALIFY row_no <= 10
