SELECT tran_year, sum(tran_year_count)::BIGINT AS tran_year_count
FROM (SELECT * FROM year_log ORDER BY update_id DESC LIMIT 100)
WHERE tran_year IS NOT NULL
GROUP BY tran_year
ORDER BY tran_year
