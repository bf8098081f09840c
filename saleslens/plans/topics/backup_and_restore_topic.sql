WITH carried AS (
    SELECT c.msg_partition, count(msg_offset) AS position
    FROM commits_in_force c
    LEFT JOIN payment_messages m ON m.msg_partition = c.msg_partition AND msg_offset < next_offset
    WHERE c.topic = 'topicA'
    GROUP BY reader_name, c.msg_partition
), restored AS (
    SELECT *, row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1 AS new_offset
    FROM payment_messages
)
SELECT msg_partition, msg_offset AS old_offset, new_offset, msg_timestamp,
    sha256(msg_value) AS value_sha256,
    (
        SELECT count(*) FROM carried c
        WHERE c.msg_partition = r.msg_partition AND position <= new_offset
    ) AS unread_by
FROM restored r
