WITH moves AS (
    SELECT *
    FROM (SELECT DISTINCT customer_id, payment_date, country, city FROM payment_history)
    WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL AND country IS NOT NULL
        AND city IS NOT NULL
    QUALIFY [country, city] IS DISTINCT FROM
        lag([country, city]) OVER (PARTITION BY customer_id ORDER BY payment_date, country, city)
)
SELECT customer_id, row_number() OVER stays AS period_no, country, city,
    payment_date AS valid_from, lead(payment_date) OVER stays AS valid_to
FROM moves
WINDOW stays AS (PARTITION BY customer_id ORDER BY payment_date, country, city)
