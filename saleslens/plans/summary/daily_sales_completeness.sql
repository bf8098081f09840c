WITH firsts AS (
    SELECT * FROM topic_payments ANTI JOIN payment_history USING (payment_id)
    WHERE payment_date IS NOT NULL AND msg_timestamp IS NOT NULL AND isfinite(amount)
    QUALIFY payment_id IS NULL OR row_number() OVER (
        PARTITION BY payment_id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
), arrivals AS (
    SELECT timezone('UTC', payment_date)::DATE AS payment_day,
        (timezone('UTC', msg_timestamp)::DATE - payment_day)::INT AS days_later,
        sum(amount) AS sales, count(*) AS orders
    FROM firsts
    GROUP BY ALL
)
SELECT *, sum(orders) OVER (PARTITION BY payment_day ORDER BY days_later)
    / sum(orders) OVER (PARTITION BY payment_day) AS known_share
FROM arrivals
