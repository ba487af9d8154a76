SELECT
    msg_partition,
    lag(msg_offset) OVER neighbours + 1 AS gap_start,
    msg_offset - 1 AS gap_end,
    msg_offset - lag(msg_offset) OVER neighbours - 1 AS missing_count,
    lag(sent_at) OVER neighbours AS time_before,
    sent_at AS time_after
FROM messages
WINDOW neighbours AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
