WITH windowed AS (
    SELECT
        time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
        product_id
    FROM sales
    WHERE product_id IS NOT NULL
)
SELECT
    window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INTEGER
        AS sales_rank,
    product_id,
    count(*) AS sale_count
FROM windowed
GROUP BY window_start, product_id
QUALIFY sales_rank <= 5
