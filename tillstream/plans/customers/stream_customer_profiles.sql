SELECT
    username,
    "first" AS first_name,
    "last" AS last_name,
    email,
    city,
    state,
    zip,
    nationality,
    min(sent_at) OVER account AS first_seen,
    max(sent_at) OVER account AS last_seen,
    count(*) OVER account AS sale_count
FROM account_sales
WINDOW account AS (PARTITION BY username)
QUALIFY row_number() OVER (
    account ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC, user_pos DESC
) = 1
