SELECT *
FROM year_log
QUALIFY row_number() OVER (
    PARTITION BY run_id, tran_year, written_at::DATE ORDER BY epoch_id DESC, update_id DESC
) = 1
