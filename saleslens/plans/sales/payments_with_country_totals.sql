SELECT payment_id, customer_id, amount, country,
    sum(amount) OVER (PARTITION BY country) AS country_sales,
    count(amount) OVER (PARTITION BY country) AS country_orders,
    amount / nullif(country_sales, 0) AS sales_share
FROM payment_history
