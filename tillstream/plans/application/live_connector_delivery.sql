SELECT 'detail' AS output_name, NULL::VARCHAR AS label, count(*) AS figure FROM sales
UNION ALL
SELECT 'year', year(sold_at)::VARCHAR, count(tran_amount)
FROM sales WHERE sold_at IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'country', nationality, count(*) FROM sales WHERE nationality IS NOT NULL GROUP BY ALL
