WITH days AS (
    SELECT
        unnest(generate_series(min(written_at)::DATE, max(written_at)::DATE, INTERVAL 1 DAY))::DATE
            AS snapshot_day
    FROM country_log
)
SELECT
    nationality,
    snapshot_day,
    arg_max(tran_country_count, (run_id, epoch_id, update_id)) AS tran_country_count,
    max(run_id) AS run_id
FROM country_log
JOIN days ON written_at::DATE <= snapshot_day
WHERE nationality IS NOT NULL
GROUP BY nationality, snapshot_day
