WITH of_messages AS (
    SELECT
        sent_at::DATE AS sent_day,
        count(*) AS message_count,
        count(payload) AS readable_messages,
        count(*) FILTER (messages.sale_count > 0) AS messages_with_sales,
        sum(messages.sale_count)::BIGINT AS sale_count
    FROM messages
    GROUP BY ALL
),
of_sales AS (
    SELECT
        sent_at::DATE AS sent_day,
        count(tran_amount) FILTER (registered IS NOT NULL) AS with_year,
        count(nationality) AS with_country
    FROM sales
    GROUP BY ALL
)
SELECT
    of_messages.*,
    coalesce(with_year, 0) AS in_year_view,
    coalesce(with_country, 0) AS in_country_view
FROM of_messages
LEFT JOIN of_sales USING (sent_day)
