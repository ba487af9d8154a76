SELECT
    log_name,
    label,
    (sum(running_count) FILTER (age <= 100))::BIGINT AS shown_count,
    arg_max(running_count, (run_id, epoch_id, update_id)) AS current_count,
    coalesce(shown_count, 0) - current_count AS excess
FROM (
    SELECT *, row_number() OVER (PARTITION BY log_name ORDER BY update_id DESC) AS age
    FROM both_logs
)
WHERE label IS NOT NULL
GROUP BY log_name, label
