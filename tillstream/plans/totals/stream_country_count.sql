SELECT nationality, count(nationality) AS tran_country_count FROM sales GROUP BY ALL
