WITH starts AS (
    SELECT msg_partition, min(msg_offset) AS start_offset
    FROM messages
    WHERE sent_at >= TIMESTAMP '2026-03-09 00:00:00'
    GROUP BY ALL
)
SELECT msg_partition, start_offset, count(*) AS message_count, sum(sale_count)::BIGINT AS sale_count
FROM messages
JOIN starts USING (msg_partition)
WHERE msg_offset >= start_offset
GROUP BY ALL
