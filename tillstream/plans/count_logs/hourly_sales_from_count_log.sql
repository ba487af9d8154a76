WITH counted AS (
    SELECT *
    FROM country_log
    WHERE nationality IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch_id, nationality ORDER BY update_id) = 1
),
steps AS (
    SELECT
        *,
        lag(tran_country_count, 1, 0) OVER (PARTITION BY run_id, nationality ORDER BY epoch_id)
            AS count_before
    FROM counted
)
SELECT
    nationality,
    date_trunc('hour', written_at) AS hour_start,
    sum(tran_country_count - count_before)::BIGINT AS new_sales,
    count(*) AS update_count
FROM steps
GROUP BY ALL
