SELECT
    nationality,
    tran_year,
    (row_number() OVER (
        PARTITION BY nationality, tran_year ORDER BY sum(money) DESC, product_id
    ))::INTEGER AS sales_rank,
    product_id,
    sum(money)::DOUBLE AS total_sales,
    count(*) AS sale_count
FROM details
WHERE product_id IS NOT NULL AND tran_amount IS NOT NULL
GROUP BY nationality, tran_year, product_id
QUALIFY sales_rank <= 10
