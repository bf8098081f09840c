-- Plain aggregates only: with window functions here, DuckDB's result varied from run to run.
WITH bounds AS (
    SELECT msg_partition, min(msg_offset)::HUGEINT AS lowest, max(msg_offset) AS highest
    FROM live_messages
    GROUP BY msg_partition
), batched AS (
    SELECT *, 6 * (msg_offset - lowest) // (highest - lowest + 1) AS batch
    FROM windowed_live_payments JOIN bounds USING (msg_partition)
), watermarks AS (
    SELECT batch AS after_batch, max(msg_timestamp) - INTERVAL 10 MINUTE AS watermark
    FROM batched
    GROUP BY batch
), closings AS (
    -- A window closes with the batch that follows the first one to move the watermark past it.
    SELECT window_end, min(after_batch) + 1 AS last_batch
    FROM batched JOIN watermarks ON watermark >= window_end
    GROUP BY window_end
)
SELECT window_start, window_end, country, sum(amount) AS sales, count(amount) AS orders
FROM batched JOIN closings USING (window_end)
WHERE batch <= last_batch
GROUP BY ALL
