SELECT reader_name, topic, msg_partition, next_offset,
    count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread_messages,
    min(msg_timestamp) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread
FROM (SELECT * FROM payment_messages UNION ALL SELECT * FROM live_messages)
JOIN (SELECT DISTINCT reader_name, topic FROM offset_commits) USING (topic)
LEFT JOIN commits_in_force USING (reader_name, topic, msg_partition)
GROUP BY ALL
