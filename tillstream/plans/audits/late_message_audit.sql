SELECT
    msg_partition,
    msg_offset,
    sent_at AS msg_timestamp,
    max(sent_at) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before,
    (epoch_us(newest_before) - epoch_us(sent_at)) / 1e6 AS late_seconds
FROM messages
QUALIFY late_seconds > 5
