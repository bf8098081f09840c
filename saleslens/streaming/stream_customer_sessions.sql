WITH marked AS (
    SELECT *, msg_timestamp - INTERVAL 10 MINUTE
        > lag(msg_timestamp) OVER (PARTITION BY customer_id ORDER BY msg_timestamp) AS after_pause
    FROM live_payments
    WHERE customer_id IS NOT NULL AND msg_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY msg_timestamp)
        AS session_no
    FROM marked
)
SELECT customer_id, min(msg_timestamp) AS session_start,
    max(msg_timestamp) + INTERVAL 10 MINUTE AS session_end,
    count(*) AS messages, count(amount) AS orders, sum(amount) AS sales
FROM numbered
GROUP BY customer_id, session_no
