SELECT
    grouping(tran_year, nationality, tran_card_type)::INTEGER AS rolled_up,
    tran_year,
    nationality,
    tran_card_type,
    count(*) AS row_count,
    count(tran_amount) AS sale_count,
    sum(money)::DOUBLE AS total_sales
FROM details
GROUP BY CUBE (tran_year, nationality, tran_card_type)
HAVING row_count > 0
