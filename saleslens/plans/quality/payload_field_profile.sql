SELECT field_name,
    CASE json_type(items[list_position(names, field_name)])
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
    END AS json_type,
    count(*) AS messages,
    field_name IN (
        'payment_id', 'customer_id', 'amount', 'payment_date', 'city', 'district', 'country'
    ) AS in_schema
FROM (SELECT names, items, unnest(list_distinct(names)) AS field_name FROM topic_payments)
GROUP BY ALL
