SELECT nationality, sum(tran_country_count)::BIGINT AS tran_country_count
FROM (SELECT * FROM country_log ORDER BY update_id DESC LIMIT 100)
WHERE nationality IS NOT NULL
GROUP BY nationality
ORDER BY nationality
