WITH counted AS (
    SELECT 'year' AS log_name, year(sold_at)::VARCHAR AS label, msg_partition, msg_offset, user_pos
    FROM sales WHERE tran_amount IS NOT NULL
    UNION ALL
    SELECT 'country', nationality, msg_partition, msg_offset, user_pos FROM sales
)
SELECT
    log_name,
    label,
    count(*) AS sale_count,
    count(DISTINCT (msg_value, user_pos)) AS distinct_sales,
    sale_count - distinct_sales AS resent_sales
FROM counted JOIN tran_messages USING (msg_partition, msg_offset)
WHERE label IS NOT NULL
GROUP BY log_name, label
