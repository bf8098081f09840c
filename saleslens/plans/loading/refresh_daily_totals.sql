SELECT timezone('UTC', payment_date)::DATE AS payment_day, country,
    sum(amount) FILTER (is_old) AS old_sales, count(amount) FILTER (is_old) AS old_orders,
    sum(amount) FILTER (NOT is_old) AS new_sales, count(amount) FILTER (NOT is_old) AS new_orders
FROM (
    SELECT payment_date, country, amount, true AS is_old,
        payment_id IN (SELECT payment_id FROM valid_changes) AS changed
    FROM payment_history
    UNION ALL
    SELECT payment_date, country, amount, false, origin != 'kept' FROM upsert_payment_history
)
GROUP BY ALL
HAVING bool_or(changed)
