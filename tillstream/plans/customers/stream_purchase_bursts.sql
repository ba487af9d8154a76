SELECT DISTINCT
    username,
    sent_at AS alert_at,
    count(*) OVER (
        PARTITION BY username ORDER BY sent_at
        RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW
    ) AS sale_count
FROM account_sales
QUALIFY sale_count >= 5
