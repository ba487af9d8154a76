WITH updates AS (
    SELECT
        update_id,
        time_bucket(INTERVAL 10 SECOND, written_at - INTERVAL 1 MICROSECOND) + INTERVAL 10 SECOND
            AS polled_at
    FROM year_log
),
polls AS (
    SELECT DISTINCT polled_at, max(update_id, 100) OVER (ORDER BY polled_at) AS seen FROM updates
)
SELECT polled_at, tran_year, sum(tran_year_count)::BIGINT AS tran_year_count
FROM (SELECT polled_at, unnest(seen) AS update_id FROM polls)
JOIN year_log USING (update_id)
WHERE tran_year IS NOT NULL
GROUP BY ALL
