-- Each live message that has a timestamp, once for either sliding window that holds it.
SELECT *, to_timestamp(300 * (floor(epoch_us(msg_timestamp) / 3e8) - steps_back)) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end
FROM (SELECT *, unnest([0, 1]) AS steps_back FROM live_payments WHERE msg_timestamp IS NOT NULL)
