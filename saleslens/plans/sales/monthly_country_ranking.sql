WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY sales DESC) AS sales_rank,
        sales / nullif(sum(sales) OVER (PARTITION BY month_start), 0) AS sales_share
    FROM (
        SELECT date_trunc('month', timezone('UTC', payment_date))::DATE AS month_start, country,
            sum(amount) AS sales, count(*) AS orders
        FROM payment_history
        WHERE payment_date IS NOT NULL AND amount IS NOT NULL AND country IS NOT NULL
        GROUP BY ALL
    )
)
SELECT this.*, earlier.sales AS previous_sales, earlier.sales_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.country = this.country AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
