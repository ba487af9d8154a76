SELECT
    CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'country' END
        AS level_name,
    nationality,
    state,
    city,
    count(*) AS row_count,
    sum(money)::DOUBLE AS total_sales,
    count(DISTINCT customer) AS customer_count
FROM details
GROUP BY nationality, ROLLUP (state, city)
