WITH daily AS (
    SELECT country, timezone('UTC', payment_date)::DATE AS payment_day, count(*) AS orders
    FROM payment_history
    WHERE payment_date IS NOT NULL AND amount IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT country,
        unnest(generate_series(min(payment_day), max(payment_day), INTERVAL 1 DAY))::DATE
            AS payment_day
    FROM daily
    GROUP BY country
), series AS (
    SELECT country, payment_day, coalesce(orders, 0) AS orders
    FROM calendar LEFT JOIN daily USING (country, payment_day)
)
SELECT *, avg(orders) OVER weeks AS usual_orders, stddev_samp(orders) OVER weeks AS spread,
    if(min(orders) OVER weeks = max(orders) OVER weeks, NULL, (orders - usual_orders) / spread)
        AS score
FROM series
WINDOW weeks AS (
    PARTITION BY country ORDER BY payment_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER weeks = 28
