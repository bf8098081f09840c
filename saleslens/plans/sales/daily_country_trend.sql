WITH daily AS (
    SELECT country, timezone('UTC', payment_date)::DATE AS payment_day,
        count(amount) AS orders, sum(amount) AS sales
    FROM payment_history
    WHERE payment_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT country,
        unnest(generate_series(min(payment_day), max(payment_day), INTERVAL 1 DAY))::DATE
            AS payment_day
    FROM daily
    GROUP BY country
), series AS (
    SELECT c.*, coalesce(orders, 0) AS orders, coalesce(sales, 0) AS sales
    FROM calendar c
    LEFT JOIN daily d ON c.country IS NOT DISTINCT FROM d.country AND c.payment_day = d.payment_day
)
SELECT *, sum(sales) OVER (PARTITION BY country ORDER BY payment_day ROWS 6 PRECEDING) AS sales_7d,
    sum(sales) OVER (PARTITION BY country ORDER BY payment_day) AS sales_to_date
FROM series
