SELECT tran_year, nationality, sum(money)::DOUBLE AS tran_year_country_total_sales
FROM records
GROUP BY ALL
