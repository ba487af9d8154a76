SELECT
    tran_year,
    count(*) AS record_count,
    sum(copies - 1)::BIGINT AS copies_dropped,
    min(tran_date) FILTER (tran_year IS NOT NULL) AS first_date,
    max(tran_date) FILTER (tran_year IS NOT NULL) AS last_date,
    sum(money)::DOUBLE AS total_sales
FROM (SELECT json_line, tran_year, tran_date, money, count(*) AS copies FROM records GROUP BY ALL)
GROUP BY tran_year
