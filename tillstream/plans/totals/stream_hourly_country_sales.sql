SELECT
    date_trunc('hour', sent_at) AS window_start,
    nationality,
    count(*) AS sale_count,
    sum(tran_amount) AS sent_total
FROM sales
GROUP BY ALL
