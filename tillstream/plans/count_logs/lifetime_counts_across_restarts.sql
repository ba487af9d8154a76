SELECT log_name, label, sum(final_count)::BIGINT AS lifetime_count, count(*) AS run_count
FROM (
    SELECT log_name, label, run_id, arg_max(running_count, (epoch_id, update_id)) AS final_count
    FROM both_logs
    GROUP BY ALL
)
GROUP BY ALL
