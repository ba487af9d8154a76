SELECT
    nationality,
    count(*) AS raw_rows,
    count(*) AS detail_rows,
    count(nationality) AS tran_country_count
FROM sales
GROUP BY ALL
