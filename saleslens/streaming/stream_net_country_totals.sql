SELECT country, count(*) AS payments, count(amount) AS orders, sum(amount) AS sales
FROM (
    SELECT * FROM live_payments
    WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY msg_key ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
)
WHERE msg_value IS NOT NULL
GROUP BY country
