WITH records AS (
    SELECT 'payment_history' AS source_name, 1 AS trust, * FROM payment_history
    UNION ALL BY NAME
    SELECT 'payment_file_lines' AS source_name, 2 AS trust, * REPLACE (
        CASE
            WHEN NOT regexp_matches(payment_date, '^\d{4}-\d\d-\d\d') THEN NULL
            WHEN regexp_matches(payment_date, ':.*[Z+-]') THEN try_cast(payment_date AS TIMESTAMPTZ)
            ELSE timezone('UTC', try_cast(payment_date AS TIMESTAMP))
        END AS payment_date)
    FROM file_payments
    UNION ALL BY NAME
    SELECT 3 + (source_name = 'live_messages')::INT AS trust, * FROM decoded_messages
), usable AS (
    SELECT *, false AS deletes FROM records
    WHERE payment_id IS NOT NULL AND customer_id IS NOT NULL AND payment_date IS NOT NULL
        AND country IS NOT NULL AND isfinite(amount)
    UNION ALL BY NAME
    SELECT *, 4 AS trust, true AS deletes,
        try_cast(decode(msg_key, 'replace') AS BIGINT) AS payment_id
    FROM live_messages
    WHERE msg_value IS NULL AND payment_id::VARCHAR = decode(msg_key, 'replace')
)
SELECT payment_id, customer_id, amount, payment_date, city, district, country, source_name,
    (count(DISTINCT source_name) OVER (PARTITION BY payment_id))::INT AS feeds
FROM usable
QUALIFY NOT deletes AND row_number() OVER (
    PARTITION BY payment_id
    ORDER BY trust DESC, msg_timestamp DESC, msg_partition DESC, msg_offset DESC, landed_at DESC,
        file_name DESC, line_no DESC, payment_date DESC, amount DESC, customer_id DESC, city DESC,
        district DESC, country DESC
) = 1
