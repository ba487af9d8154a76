WITH buyers AS (
    SELECT
        sent_at::DATE AS sent_day,
        nationality,
        nullif(
            translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            ''
        ) AS buyer
    FROM sales
)
SELECT
    sent_day,
    nationality,
    count(customer) AS returning_sales,
    count(buyer) - count(customer) AS new_sales,
    count(*) - count(buyer) AS anonymous_sales
FROM buyers
LEFT JOIN (SELECT DISTINCT customer FROM details) ON customer = buyer
GROUP BY ALL
