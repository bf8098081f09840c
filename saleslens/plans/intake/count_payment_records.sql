SELECT 'payment_messages' AS source_name, count(*) AS records, count(amount) AS orders,
    count(*) - count(country) AS without_country
FROM topic_payments
UNION ALL
SELECT 'live_messages', count(*), count(amount), count(*) - count(country) FROM live_payments
UNION ALL
SELECT 'payment_file_lines', count(*), count(amount), count(*) - count(country) FROM file_payments
UNION ALL
SELECT 'payment_history', count(*), count(amount), count(*) - count(country) FROM payment_history
