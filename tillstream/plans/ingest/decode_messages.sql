SELECT
    msg_partition,
    msg_offset,
    payload IS NOT NULL AS readable,
    [json_extract_string(item, '$.user.username') FOR item IN items] AS usernames,
    nationality,
    seed,
    version,
    tran_card_type,
    product_id,
    tran_amount
FROM messages
