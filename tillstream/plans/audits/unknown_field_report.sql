WITH used AS (
    SELECT
        msg_partition, msg_offset, sent_at, 'top' AS place, unnest(json_keys(payload)) AS field_name
    FROM messages
    UNION
    SELECT
        msg_partition, msg_offset, sent_at, 'tran_detail',
        unnest(json_keys(payload, '$.tran_detail'))
    FROM messages
    UNION
    SELECT msg_partition, msg_offset, sent_at, 'user', unnest(json_keys(item, '$.user'))
    FROM sales
)
SELECT
    place,
    field_name,
    count(*) AS message_count,
    min(sent_at) AS first_seen,
    max(sent_at) AS last_seen
FROM used
WHERE NOT CASE place
    WHEN 'top' THEN field_name IN ('results', 'nationality', 'seed', 'version', 'tran_detail')
    WHEN 'tran_detail' THEN field_name IN ('tran_card_type', 'product_id', 'tran_amount')
    ELSE field_name IN (
        'gender', 'name', 'location', 'email', 'username', 'password', 'salt', 'md5', 'sha1',
        'sha256', 'registered', 'dob', 'phone', 'cell', 'PPS', 'picture'
    )
END
GROUP BY ALL
