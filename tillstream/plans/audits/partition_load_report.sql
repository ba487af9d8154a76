WITH top_keys AS (
    SELECT msg_partition, msg_key AS top_key, count(*) AS sent
    FROM tran_messages
    WHERE msg_key IS NOT NULL
    GROUP BY msg_partition, msg_key
    QUALIFY row_number() OVER (PARTITION BY msg_partition ORDER BY sent DESC, msg_key) = 1
)
SELECT
    msg_partition,
    count(*) AS message_count,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes,
    count(DISTINCT msg_key) AS key_count,
    top_key,
    sent / count(*) AS top_key_share
FROM tran_messages LEFT JOIN top_keys USING (msg_partition)
GROUP BY msg_partition, top_key, sent
