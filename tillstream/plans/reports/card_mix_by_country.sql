SELECT
    nationality,
    tran_card_type,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY nationality) AS row_share,
    sum(money)::DOUBLE AS total_sales,
    avg(tran_amount) AS mean_amount
FROM details
GROUP BY nationality, tran_card_type
