SELECT
    row_number() OVER (
        ORDER BY amount DESC NULLS LAST, payment_id, customer_id, payment_date, h.city, h.district,
            h.country
    ) AS row_no,
    payment_id, customer_id, amount, payment_date,
    nullif(city, '') AS city, nullif(district, '') AS district, nullif(country, '') AS country
FROM payment_history h
