SELECT
    user_id,
    count(DISTINCT (email, tran_date)) AS sale_count,
    count(*) AS row_count,
    count(DISTINCT email) AS email_count
FROM details
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING sale_count >= 2
