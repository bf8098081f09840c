SELECT 'topicB' AS topic, NULL::VARCHAR AS msg_key,
    '{' || concat_ws(
        ',', '"country":' || to_json(country), '"sales":' || to_json(sales),
        '"orders":' || to_json(orders)
    ) || '}' AS msg_value
FROM country_summary_console
