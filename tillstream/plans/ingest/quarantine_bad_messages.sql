WITH users AS (
    SELECT
        msg_partition,
        msg_offset,
        bool_or(json_type(item, '$.user') IS DISTINCT FROM 'OBJECT') AS lacks_user,
        bool_or(registered IS NULL) AS lacks_date
    FROM sales
    GROUP BY ALL
)
SELECT
    msg_partition,
    msg_offset,
    CASE
        WHEN text IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
        WHEN payload IS NULL THEN 'unreadable'
        WHEN sale_count = 0 THEN 'no_sales'
        WHEN lacks_user THEN 'no_user'
        WHEN coalesce(len(tran_card_type), 0) = 0 THEN 'no_cards'
        WHEN tran_amount IS NULL THEN 'no_amount'
        WHEN lacks_date THEN 'no_date'
    END AS reason,
    coalesce(octet_length(msg_value), 0) AS payload_bytes
FROM messages
LEFT JOIN users USING (msg_partition, msg_offset)
WHERE reason IS NOT NULL
