WITH paused AS (
    SELECT
        *,
        sent_at > lag(sent_at) OVER (PARTITION BY username ORDER BY sent_at) + INTERVAL 30 MINUTE
            AS after_pause
    FROM account_sales
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY username ORDER BY sent_at) AS number
    FROM paused
)
SELECT
    username,
    min(sent_at) AS session_start,
    max(sent_at) AS last_sale_at,
    count(*) AS sale_count,
    sum(tran_amount) AS sent_total
FROM numbered
GROUP BY username, number
