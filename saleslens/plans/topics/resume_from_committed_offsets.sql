SELECT country, count(*) AS messages, count(amount) AS orders, sum(amount) AS sales
FROM topic_payments
LEFT JOIN (SELECT * FROM commits_in_force WHERE reader_name = 'country_summary')
    USING (topic, msg_partition)
WHERE next_offset IS NULL OR msg_offset >= next_offset
GROUP BY country
