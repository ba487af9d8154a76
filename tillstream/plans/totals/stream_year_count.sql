SELECT year(sold_at)::INTEGER AS tran_year, count(tran_amount) AS tran_year_count
FROM sales
GROUP BY ALL
