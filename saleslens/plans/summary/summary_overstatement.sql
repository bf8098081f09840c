WITH marked AS (
    SELECT country, amount, payment_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY payment_id
        ORDER BY msg_timestamp DESC NULLS LAST, msg_partition DESC, msg_offset DESC
    ) AS stands
    FROM topic_payments
    WHERE isfinite(amount)
)
SELECT country, sum(amount) AS sales, count(*) AS orders,
    coalesce(sum(amount) FILTER (stands), 0) AS net_sales, count(*) FILTER (stands) AS net_orders,
    1 - net_orders / count(*) AS repeated_share
FROM marked
GROUP BY country
