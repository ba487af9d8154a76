WITH located AS (
    SELECT
        *,
        row_number() OVER in_order AS sale_no,
        (street, city, state, zip) IS DISTINCT FROM lag((street, city, state, zip)) OVER in_order
            AS moved
    FROM account_sales
    WHERE coalesce(street, city, state, zip::VARCHAR) IS NOT NULL
    WINDOW in_order AS (PARTITION BY username ORDER BY sent_at, msg_partition, msg_offset, user_pos)
),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY username ORDER BY sale_no) AS stretch_no
    FROM located
)
SELECT
    username,
    stretch_no,
    street,
    city,
    state,
    zip,
    min(sent_at) AS valid_from,
    lead(min(sent_at)) OVER (PARTITION BY username ORDER BY stretch_no) AS valid_to,
    count(*) AS sale_count
FROM numbered
GROUP BY username, stretch_no, street, city, state, zip
