SELECT * FROM payment_history
QUALIFY 1 = row_number() OVER (
    PARTITION BY country
    ORDER BY amount NULLS FIRST, payment_id NULLS FIRST, customer_id NULLS FIRST,
        payment_date NULLS FIRST, city NULLS FIRST, district NULLS FIRST
)
