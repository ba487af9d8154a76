SELECT
    * EXCLUDE (newest),
    newest[4] AS current_count,
    CASE WHEN [run_id, epoch_id] = newest[:2] THEN 'repeated' ELSE 'stale' END AS finding
FROM (
    SELECT
        *,
        max([run_id, epoch_id, update_id, running_count]) OVER (
            PARTITION BY log_name, label ORDER BY update_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest
    FROM both_logs
)
WHERE [run_id, epoch_id] <= newest[:2]
