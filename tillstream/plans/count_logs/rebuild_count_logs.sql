WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY time_bucket(INTERVAL 5 SECOND, sent_at)) - 1 AS epoch_id
    FROM sales
),
batches AS (
    SELECT 'year' AS log_name, epoch_id, year(sold_at)::VARCHAR AS label, count(tran_amount) AS n
    FROM numbered GROUP BY ALL
    UNION ALL
    SELECT 'country', epoch_id, nationality, count(nationality) FROM numbered GROUP BY ALL
)
SELECT
    log_name,
    epoch_id,
    label,
    (sum(n) OVER (PARTITION BY log_name, label ORDER BY epoch_id))::BIGINT AS running_count
FROM batches
