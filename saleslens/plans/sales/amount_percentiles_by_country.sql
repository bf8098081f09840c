SELECT country, orders, amounts[1] AS min_amount, amounts[(50 * orders + 99) // 100] AS p50,
    amounts[(90 * orders + 99) // 100] AS p90, amounts[(99 * orders + 99) // 100] AS p99,
    amounts[orders] AS max_amount
FROM (
    SELECT country, count(*) AS orders, list(amount ORDER BY amount) AS amounts
    FROM payment_history
    WHERE amount IS NOT NULL
    GROUP BY country
)
