SELECT
    row_number() OVER (
        ORDER BY amount DESC, payment_id, customer_id, payment_date, city, district, country
    ) AS row_no,
    *
FROM payment_history
WHERE amount IS NOT NULL
QUALIFY row_no <= 25
