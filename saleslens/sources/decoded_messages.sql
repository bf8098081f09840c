-- The messages of both topics with their payment fields.
WITH texts AS (
    SELECT *, decode(msg_value, 'replace') AS text
    FROM (
        SELECT 'payment_messages' AS source_name, * FROM payment_messages
        UNION ALL
        SELECT 'live_messages', * FROM live_messages
    )
), objects AS (
    SELECT *, regexp_extract(text, '(?s)^\s*\{.*\}') AS braced,
        CASE WHEN json_valid(braced) THEN braced END AS object
    FROM texts
), entries AS (
    -- Reversed, so that a search finds the last value of a repeated key.
    SELECT *, list_reverse(json_keys(object)) AS names,
        list_reverse(json_extract(object, '$.*')) AS items
    FROM objects
), fields AS (
    SELECT *,
        items[list_position(names, 'payment_id')] AS id_json,
        items[list_position(names, 'customer_id')] AS customer_json,
        items[list_position(names, 'amount')] AS amount_json,
        items[list_position(names, 'payment_date')] AS date_json,
        date_json ->> '$' AS date_text
    FROM entries
)
SELECT source_name, topic, msg_key, msg_value, msg_partition, msg_offset, msg_timestamp,
    names, items,
    CASE WHEN json_type(id_json) LIKE '%BIGINT' THEN try_cast(id_json AS BIGINT) END AS payment_id,
    CASE WHEN json_type(customer_json) LIKE '%BIGINT' THEN try_cast(customer_json AS BIGINT) END
        AS customer_id,
    CASE WHEN json_type(amount_json) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(amount_json ->> '$' AS FLOAT) END AS amount,
    CASE
        WHEN json_type(date_json) LIKE '%BIGINT' THEN to_timestamp(try_cast(date_text AS BIGINT))
        WHEN regexp_matches(date_text, ':.*[Z+-]') THEN try_cast(date_text AS TIMESTAMPTZ)
        ELSE timezone('UTC', try_cast(date_text AS TIMESTAMP))
    END AS payment_date,
    items[list_position(names, 'city')] ->> '$' AS city,
    items[list_position(names, 'district')] ->> '$' AS district,
    items[list_position(names, 'country')] ->> '$' AS country
FROM fields
