WITH dated AS (
    SELECT *, min(tran_year) OVER (PARTITION BY customer) AS cohort_year
    FROM details
    WHERE customer IS NOT NULL AND tran_year IS NOT NULL
),
cohorts AS (SELECT cohort_year, count(DISTINCT customer) AS size FROM dated GROUP BY cohort_year)
SELECT
    cohort_year,
    tran_year,
    count(DISTINCT customer) AS customer_count,
    sum(money)::DOUBLE AS total_sales,
    customer_count / size AS retention
FROM dated JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, tran_year, size
