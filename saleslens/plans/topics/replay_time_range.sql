WITH bounded AS (
    SELECT *,
        min(msg_offset) FILTER (msg_timestamp >= '2024-07-15 00:00:00+00') OVER part
            AS start_offset,
        min(msg_offset) FILTER (msg_timestamp >= '2024-08-01 00:00:00+00') OVER part
            AS end_offset
    FROM topic_payments
    WINDOW part AS (PARTITION BY msg_partition)
), marked AS (
    SELECT *, msg_offset >= start_offset AND coalesce(msg_offset < end_offset, true) AS replayed
    FROM bounded
)
SELECT msg_partition, start_offset, end_offset, count(*) FILTER (replayed) AS messages,
    count(amount) FILTER (replayed) AS orders, sum(amount) FILTER (replayed) AS sales
FROM marked
GROUP BY ALL
