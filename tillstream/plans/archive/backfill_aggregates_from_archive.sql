SELECT
    'year' AS grouping_name,
    tran_year,
    NULL::VARCHAR AS nationality,
    NULL::VARCHAR AS tran_card_type,
    count(tran_amount) AS sale_count,
    NULL::DOUBLE AS total_sales
FROM records GROUP BY tran_year
UNION ALL
SELECT 'country', NULL, nationality, NULL, count(nationality), NULL
FROM records GROUP BY nationality
UNION ALL
SELECT 'card', NULL, NULL, tran_card_type, count(tran_card_type), sum(money)::DOUBLE
FROM records GROUP BY tran_card_type
UNION ALL
SELECT 'year_country', tran_year, nationality, NULL, NULL, sum(money)::DOUBLE
FROM records GROUP BY tran_year, nationality
