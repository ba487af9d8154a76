SELECT
    run_id,
    min(written_at) AS first_write,
    max(written_at) AS last_write,
    count(*) FILTER (log_name = 'year') AS year_updates,
    count(*) FILTER (log_name = 'country') AS country_updates,
    count(*) - count(DISTINCT (log_name, epoch_id, label)) AS repeated_updates,
    (epoch_us(min(written_at)) - epoch_us(lag(max(written_at)) OVER (ORDER BY run_id))) / 1e6
        AS gap_seconds
FROM both_logs
GROUP BY run_id
