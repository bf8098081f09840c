SELECT country, msg_timestamp AS silent_from,
    lead(msg_timestamp) OVER (PARTITION BY country ORDER BY msg_timestamp) AS silent_until
FROM live_payments
WHERE country IS NOT NULL AND msg_timestamp IS NOT NULL
QUALIFY silent_from + INTERVAL 30 MINUTE
    < coalesce(silent_until, (SELECT max(msg_timestamp) FROM live_messages))
