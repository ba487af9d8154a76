WITH aged AS (
    SELECT
        gender,
        money,
        make_timestamp(dob::BIGINT * 1000000)::DATE AS born,
        make_timestamp(registered::BIGINT * 1000000)::DATE AS sold,
        year(sold) - year(born) - (strftime(sold, '%m%d') < strftime(born, '%m%d'))::INTEGER AS age
    FROM records
)
SELECT
    gender,
    CASE WHEN born <= sold THEN (age // 10 * 10)::INTEGER END AS age_band,
    count(*) AS row_count,
    sum(money)::DOUBLE AS total_sales
FROM aged
GROUP BY ALL
